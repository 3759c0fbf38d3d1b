"""The producer register: updates typed by field agents, and towns mapped to the known list despite misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.text import fold_text
from supplyflow.operators.cleanse import apply_defaults

UPDATED = ("farm_name", "municipality", "state", "daily_capacity_l")
# Letters that a town's spelling may have wrong, missing or too many.
MOST_EDITS = 2


def apply_updates(producers: DataFrame, updates: DataFrame) -> DataFrame:
    """The register with each column's latest update that has a value; new farms are added.

    The latest update is that which landed last, of those the one sent last.
    Applying updates twice, or one night at a time, gives the same register.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("loaded_at", "update_id", c)))[c].alias(f"new_{c}") for c in UPDATED
    ]
    changes = updates.groupBy("producer_id").agg(*latest)
    both = producers.join(changes, "producer_id", "full_outer")
    return apply_defaults(both.select("producer_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in UPDATED]))


def with_letters_deleted(text: Column, most: int = MOST_EDITS) -> Column:
    """The text and all that is left of it when up to ``most`` of its characters are deleted."""

    def shorter(x: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(x))
        return F.when(
            F.length(x) > 0,
            F.transform(places, lambda k: F.concat(F.substring(x, F.lit(1), k - 1), F.substring(x, k + 1, F.length(x)))),
        ).otherwise(F.array().cast("array<string>"))

    found = newest = F.array(text)
    for _ in range(most):
        newest = F.array_distinct(F.flatten(F.transform(newest, shorter)))
        found = F.array_union(found, newest)
    return found


def nearest_towns(spellings: DataFrame, municipalities: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """municipality and canonical_municipality for every spelling that is nearest to a single listed town.

    Two texts within two edits have something in common once up to two letters
    are deleted from each. Towns are indexed by all that can be left of them, so
    a spelling meets only those near it. Texts are folded first: case, accents
    and extra white space are no edits.
    """
    towns = municipalities.where("municipality is not null").select(
        F.col("municipality").alias("town"), fold_text("municipality").alias("town_key")
    ).distinct()
    index = towns.select("town", "town_key", F.explode(with_letters_deleted(F.col("town_key"), most)).alias("rest"))
    longest = towns.select(F.max(F.length("town_key"))).scalar()
    folded = spellings.select("municipality", fold_text("municipality").alias("key"))
    # Longer texts are farther than that from every town.
    folded = folded.where(F.length("key") <= longest + most)
    met = folded.withColumn("rest", F.explode(with_letters_deleted(F.col("key"), most))).join(index, "rest")
    near = met.select("municipality", "town", F.levenshtein("key", "town_key", most).alias("edits")).where("edits >= 0").distinct()
    ranked = near.groupBy("municipality").agg(F.sort_array(F.collect_list(F.struct("edits", "town"))).alias("near"))
    first, second = F.get("near", F.lit(0)), F.get("near", F.lit(1))
    is_single = second.isNull() | (second["edits"] > first["edits"])
    return ranked.where(is_single).select("municipality", first["town"].alias("canonical_municipality"))


def map_towns(producers: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The register with each producer's town as the known list spells it.

    That is the town spelled alike, else the nearest one within two edits; null
    if there is none or several are equally near. Only distinct spellings are
    looked up.
    """
    listed = municipalities.select("municipality").where("municipality is not null").distinct()
    spellings = producers.select("municipality").where("municipality is not null").distinct()
    near = nearest_towns(spellings.join(listed, "municipality", "left_anti"), municipalities)
    known = listed.select("municipality", F.col("municipality").alias("canonical_municipality")).unionByName(near)
    return producers.join(known, "municipality", "left").select(
        "producer_id", "farm_name", "municipality", "canonical_municipality", "state", "daily_capacity_l"
    )
