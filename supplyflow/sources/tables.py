"""Reading the raw tables and locating shared storage."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyflow.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """The raw tables of one data set, stored as ``<folder>/<name>.parquet``.

    Each access builds a lazy scan, so Catalyst prunes columns and pushes
    filters into the Parquet reader for every query separately.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.folder, name))
        schema = SCHEMAS.get(name)
        return conform(df, schema) if schema is not None else df

    @property
    def producers(self) -> DataFrame:
        return self.read("producers")

    @property
    def vehicles(self) -> DataFrame:
        return self.read("vehicles")

    @property
    def pickups(self) -> DataFrame:
        return self.read("pickups")

    @property
    def batches(self) -> DataFrame:
        return self.read("batches")

    @property
    def fleet_snapshots(self) -> DataFrame:
        return self.read("fleet_snapshots")

    @property
    def municipalities(self) -> DataFrame:
        return self.read("municipalities")

    @property
    def producer_updates(self) -> DataFrame:
        return self.read("producer_updates")

    @property
    def past_deliveries(self) -> DataFrame:
        return self.read("past_deliveries")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and stream state.

    This is the cluster's ``spark.checkpoint.dir``: every executor can reach
    it, unlike a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    return root.rstrip("/")


# Version of the stored layout (tables, sinks, checkpoints). Changing what a job
# stores changes this, so a job never resumes from state it can no longer read.
STORE_LAYOUT = "layout-3"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one input, under the shared storage root.

    Rerunning the job on the same input reuses (and replaces) its tables;
    another input gets its own folder, so streams never mix checkpoints.
    """
    tag = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return posixpath.join(storage_root(spark), "supplyflow", STORE_LAYOUT, job, tag)
