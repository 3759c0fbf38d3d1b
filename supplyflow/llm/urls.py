"""Allowing and blocking pages by URL: listed rules first, then token rules mined from what the list says."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"

#: Listed rules: what to do with a host and its subdomains, from a path on.
SITE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: The item that marks a blocked URL among its tokens; no token has an equals sign.
BLOCKED = "verdict=block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        same_site = (host == name) | host.endswith(f".{name}")
        fitting.append(F.when(same_site & path.startswith(slash + start), rule))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, in order; parts without a letter, such as page numbers, say nothing."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda x: x.rlike(r"\p{L}"))))


def holding(token_sets: DataFrame, combinations: DataFrame) -> DataFrame:
    """Pairs of token sets and the combinations (antecedent, key) that they hold in full."""
    keyed = token_sets.withColumn("key", F.explode("tokens")).join(combinations, "key")
    return keyed.where(F.size(F.array_except("antecedent", "tokens")) == 0)


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations whose URLs are mostly blocked wherever the list speaks of them, as antecedent and key.

    Takes tokens, blocked and the listed rule of URLs that have one. Rules need
    min_support of these URLs and min_confidence. Each is then tested on one
    listed rule at a time: if the URLs of all other listed rules give it enough
    confidence, it foretells that the held-out ones are blocked, and at least
    min_confidence of what it foretells must be true. So a combination known from
    a single listed rule, such as the name of a site of which one part is listed,
    says nothing about other URLs. Rules that hold a shorter one of at least their
    confidence are left out, as it blocks the same URLs. A rule's key is its
    rarest token, under which an inverted index finds it.
    """
    marked = F.when(F.col("blocked"), F.array_append("tokens", BLOCKED)).otherwise(F.col("tokens"))
    items = labelled.select(marked.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keyed = rules.select("antecedent", "confidence", "support", F.explode("antecedent").alias("token"))
    keyed = keyed.join(frequent, "token").groupBy("antecedent", "confidence", "support")
    keyed = keyed.agg(F.min_by("token", F.struct("freq", "token")).alias("key"))

    counted = labelled.groupBy("tokens", "rule").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
    by_rule = holding(counted, keyed).groupBy("antecedent", "key", "confidence", "support", "rule")
    by_rule = by_rule.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    tested = by_rule.groupBy("antecedent", "key", "confidence", "support").agg(
        F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.collect_list(F.struct("n", "bad")).alias("parts")
    )
    elsewhere = F.filter(
        "parts",
        lambda x: (F.col("all_n") > x["n"])
        & (F.col("all_bad") - x["bad"] >= min_confidence * (F.col("all_n") - x["n"])),
    )
    total = lambda name: F.aggregate(elsewhere, F.lit(0).cast("long"), lambda sum_, x: sum_ + x[name])
    good = tested.where((total("n") > 0) & (total("bad") >= min_confidence * total("n")))
    good = good.select("antecedent", "key", "confidence").checkpoint()
    longer = good.select(F.col("antecedent").alias("tokens"), F.col("confidence").alias("own"))
    covered = holding(longer, good).where("size(antecedent) < size(tokens) and confidence >= own")
    covered = covered.select(F.col("tokens").alias("antecedent")).distinct()
    return good.join(covered, "antecedent", "left_anti").select("antecedent", "key")


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    min_support: float = 0.001,
    min_confidence: float = 0.8,
) -> DataFrame:
    """The pages with host, path, rule and verdict.

    The longest listed rule that fits a URL decides. For all other URLs, token
    combinations are mined with FP-growth from the listed ones: a combination
    blocks if at least min_confidence of the listed URLs that hold it are
    blocked, also under listed rules that it was not learnt from. URLs without a
    listed rule are no examples of either kind. One that no rule blocks is
    allowed.

    Null URLs and those without :// have an empty host and path and are
    allowed. Each row is judged by its URL alone, so repeated rows and ids are
    fine. An empty table gives no rows. Columns named like a result are
    replaced; all others stay as they are.
    """
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = pages.where("rule is not null").select(tokens.alias("tokens"), (listed == BLOCK).alias("blocked"), "rule")
    mined = mine_rules(labelled, min_support, min_confidence)

    open_ = pages.where("rule is null").select(tokens.alias("tokens")).distinct()
    blocked = holding(open_, mined).select("tokens").distinct()
    blocked = blocked.select(F.col("tokens").alias("_tokens"), F.lit(BLOCK).alias("_mined"))
    judged = pages.join(blocked, F.col("rule").isNull() & (tokens == F.col("_tokens")), "left")
    return judged.withColumn("verdict", F.coalesce(listed, "_mined", F.lit(ALLOW))).drop("_tokens", "_mined")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
