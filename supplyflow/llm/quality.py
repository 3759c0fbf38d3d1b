"""Quality filtering by rules that vote, weighted by accuracies learnt without labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

GOOD, BAD, ABSTAIN = 1, -1, 0

#: What each rule looks at, up to which value it votes good, and from which value on bad. Between them it abstains.
RULES = {
    "few_words": (lambda: 1 / F.greatest("n_words", F.lit(1)), 1 / 50, 1 / 20),
    "long_words": (lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)), 9.0, 14.0),
    "symbols": (lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), 0.005, 0.03),
    "symbol_runs": (lambda: F.col("n_symbol_runs") / F.greatest("n_words", F.lit(1)), 0.05, 0.2),
    "other_than_letters": (lambda: 1 - F.col("n_letters") / F.greatest("word_chars", F.lit(1)), 0.1, 0.18),
    "capitals": (lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.1, 0.3),
    "repeated_lines": (lambda: F.col("n_dup_lines") / (F.col("n_lines") + 3), 0.05, 0.3),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), 0.05, 0.2),
}


def measure(docs: DataFrame) -> DataFrame:
    """doc_id with the counts that the rules need, from whole texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(F.col("doc_id").cast("long"), words.alias("words"), lines.alias("lines"))
    joined = F.array_join("words", "")
    grams = F.transform("hashes", lambda _, k: F.xxhash64(*[F.get("hashes", k + j) for j in range(WINDOW)]))
    counted = counted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count(joined, F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_symbol_runs"),
        F.length(F.regexp_replace(joined, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.regexp_count(joined, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    # A window of words at each word but the last few; equal ones become neighbours when sorted.
    counted = counted.withColumn("grams", F.slice(grams, 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")))
    placed = F.transform("grams", lambda x, k: F.struct(x.alias("gram"), k.alias("at")))
    counted = counted.drop("hashes").withColumn(
        "placed", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(placed))
    )
    twice = F.filter(
        "placed",
        lambda x, k: (x["gram"] == F.get("placed", k - 1)["gram"]) | (x["gram"] == F.get("placed", k + 1)["gram"]),
    )
    counted = counted.drop("grams").withColumn("twice", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate(
        "twice",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda total, at: F.struct(
            (total["n"] + F.least(F.lit(WINDOW), at - total["last"])).alias("n"), at.alias("last")
        ),
    )
    return counted.drop("placed").withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0))).drop("twice")


def votes() -> dict[str, Column]:
    return {
        name: F.when(value() <= good, GOOD).when(value() >= bad, BAD).otherwise(ABSTAIN)
        for name, (value, good, bad) in RULES.items()
    }


def rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of quality: the prior, and for each rule what each of its votes adds.

    Expectation-maximisation over distinct vote patterns and their numbers.
    Each rule has a rate of each vote among good and among bad documents; all
    rates and the share of good documents follow from the posteriors, and these
    from them. A rule never counts against its own vote.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    prior, weights = math.log(4), [{GOOD: 0.7, BAD: -1.5, ABSTAIN: 0.0} for _ in range(n_rules)]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        posterior = [1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weights, p)))) for p, _ in patterns]
        good = sum(n * q for (_, n), q in zip(patterns, posterior))
        prior = math.log((good + 1) / (total - good + 1))
        for k in range(n_rules):
            for vote in (GOOD, BAD, ABSTAIN):
                own = [(n, q) for (p, n), q in zip(patterns, posterior) if p[k] == vote]
                of_good = (sum(n * q for n, q in own) + 1) / (good + 3)
                of_bad = (sum(n * (1 - q) for n, q in own) + 1) / (total - good + 3)
                weights[k][vote] = math.log(of_good / of_bad)
            weights[k][GOOD] = max(weights[k][GOOD], 0.0)
            weights[k][BAD] = min(weights[k][BAD], 0.0)
            weights[k][ABSTAIN] = 0.0
    return prior, weights


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts, votes and the posterior probability of quality for each document.

    Rules vote on a document or abstain. How much each vote is worth is learnt
    from how the rules agree over all documents: one pass counts the vote
    patterns (at most three to the number of rules), and the driver fits the
    accuracies to these counts. Documents under ten words, or with over a fifth
    of their words in repeated five-word windows, fail whatever the rules say.

    A null text has no words and fails. Rows are judged one by one, so repeated
    rows and null ids are fine; an empty table gives no rows; other columns are
    ignored. The counts are kept in the checkpoint folder between the passes.
    """
    measured = measure(docs).withColumns(votes()).checkpoint()
    names = list(RULES)
    rows = measured.groupBy(*names).count().collect()
    prior, weights = rule_weights([(tuple(row[name] for name in names), row["count"]) for row in rows])
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(0.0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"quality": 1 / (1 + F.exp(-odds)), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind the verdict."""
    judged = judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *columns, "base_failed", "kept", "quality")
