"""Silver cleansing of the raw tables.

Everything here is a narrow transformation or a join against a dimension;
Catalyst broadcasts a dimension only when its measured size is under the
broadcast threshold and otherwise plans a sort-merge join, where adaptive
execution splits a hot producer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.text import fold_text

# Value the register declares for a missing state.
DEFAULT_STATE = "MG"
# Transport temperature assumed when the truck's sensor reported nothing.
IMPUTED_TEMPERATURE_C = 4.0

def known_producers(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Pickups whose producer is in the register; a null id never matches.

    A semi join keeps each pickup at most once even if the register repeated
    an id, and needs only the key column of the register.
    """
    return pickups.join(producers.select("producer_id"), "producer_id", "left_semi")


def impute_temperature(pickups: DataFrame) -> DataFrame:
    """Replace a null temperature with 4.0 and flag it; NaN is kept and not flagged."""
    return pickups.select(
        "pickup_id",
        "producer_id",
        "vehicle_id",
        "collected_at",
        "volume_l",
        F.coalesce(F.col("temperature_c"), F.lit(IMPUTED_TEMPERATURE_C)).alias("temperature_c"),
        F.col("temperature_c").isNull().cast("int").alias("sensor_failed"),
        "distance_km",
    )


def clean_pickups(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Silver pickups: drop stops of unknown producers, impute and flag missing temperatures."""
    return impute_temperature(known_producers(pickups, producers))


def find_orphans(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """The raw pickups that cleansing discards: null or unregistered producer."""
    return pickups.join(producers.select("producer_id"), "producer_id", "left_anti").select(
        *pickups.columns
    )


def apply_defaults(producers: DataFrame) -> DataFrame:
    """Fill the declared default state for producers that have none.

    A register exported without the column gets it, filled with the default.
    """
    if "state" not in producers.columns:
        return producers.withColumn("state", F.lit(DEFAULT_STATE))
    return producers.withColumn("state", F.coalesce(F.col("state"), F.lit(DEFAULT_STATE)))


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows sharing key and version are copies, so any of them may be kept. This is
    an aggregation with map-side partial results, so a key repeated millions of
    times is reduced inside each task before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("v"), *[F.col(c) for c in others])).alias("best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"best.{c}").alias(c) for c in others], F.col("best.v").alias(version)
    ).select(*df.columns)


def dedupe_pickups(pickups: DataFrame) -> DataFrame:
    """Latest landed version of each pickup id, ids compared exactly as stored."""
    return latest_versions(pickups, "pickup_id", "loaded_at")


def normalize_municipality(producers: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Conform each producer's town to the known list.

    Names are compared on a folded key (compatibility decomposition without
    combining marks, case folded, white space trimmed and collapsed). Folding
    needs Python's Unicode tables, so it runs as a pandas UDF, but only on the
    distinct raw spellings, which repeat across many producers; the result is
    joined back by the raw spelling. The town list is a fixed reference table
    of a few dozen rows, so it is broadcast. An exact spelling wins if two
    listed towns fold alike.
    """
    towns = municipalities.select(
        fold_text("municipality").alias("town_key"),
        F.struct(
            F.lit(0).alias("rank"),
            F.col("municipality").alias("canonical_municipality"),
            "state",
            "microregion",
        ).alias("town"),
    )
    towns = towns.groupBy("town_key").agg(F.collect_list("town").alias("towns"))
    spellings = producers.select("municipality").where(F.col("municipality").isNotNull()).distinct()
    keyed = spellings.select("municipality", fold_text("municipality").alias("town_key"))
    candidates = keyed.join(towns, "town_key", "inner")
    # Prefer the listed spelling equal to the raw one, then the lowest spelling.
    ranked = F.transform(
        "towns",
        lambda t: t.withField(
            "rank", F.when(t["canonical_municipality"] == F.col("municipality"), 0).otherwise(1)
        ),
    )
    best = candidates.select("municipality", F.array_min(ranked).alias("best"))
    joined = producers.select("producer_id", "municipality").join(best, "municipality", "left")
    return joined.select(
        "producer_id",
        "municipality",
        F.col("best.canonical_municipality").alias("canonical_municipality"),
        F.col("best.state").alias("state"),
        F.col("best.microregion").alias("microregion"),
        F.col("best").isNotNull().alias("matched"),
    )
