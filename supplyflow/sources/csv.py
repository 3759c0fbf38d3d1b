"""Headed UTF-8 CSV exchange: export and typed ingest with a corrupt-record quarantine.

Null is written as an empty field and an empty string as ``""``; text with
commas, quotes or line breaks is quoted with doubled quotes; leading and
trailing spaces are kept; timestamps carry microseconds and dates are ISO.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from supplyflow.sources.schemas import RAW_HEADERS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
CORRUPT_COLUMN = "_corrupt_record"
# A file whose fields may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000
# A quoted empty field is read as this marker and turned back into "" after
# parsing, because the reader otherwise treats it like the empty null field.
# Unicode reserves this code point for such internal use, so no text holds it.
_EMPTY_MARK = "\ufdd0"

WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": DATE_FORMAT,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files of at most ROWS_PER_FILE rows, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def _restore_empty(df: DataFrame, schema: StructType) -> DataFrame:
    """Turn the quoted-empty marker back into "" in the string columns of ``schema``."""
    strings = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (columns by position)."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return _restore_empty(df, schema)


def scan_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a headed CSV folder inferring column types from the data.

    Convenient for exploring an export; jobs use :func:`read_csv` or
    :func:`parse_csv` with the declared schema instead, because inference costs
    an extra pass over the files and can guess a narrower type than declared.
    With ``table``, the cooperative's original headers are renamed to ours.
    """
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", True).csv(path)
    if table is not None:
        df = df.withColumnsRenamed({raw: ours for raw, ours in RAW_HEADERS[table].items() if raw in df.columns})
    string_fields = StructType([f for f in df.schema.fields if isinstance(f.dataType, StringType)])
    return _restore_empty(df, string_fields)


def parse_csv(
    spark: SparkSession, path: str, schema: StructType, table: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Parse with the declared schema, keeping each malformed line.

    Rows that fail to parse keep what could be parsed and carry the raw line
    in ``_corrupt_record``; well-formed rows have it null. If ``table`` names a
    raw table whose files carry the cooperative's original headers, the header
    line must match them and the columns are renamed to the declared names.
    Those files do not say when a row landed: ``loaded_at`` is then the moment
    the file was last written.

    Pass ``multi_line=False`` for files without line breaks inside a field, so
    that Spark can split a large file among tasks.
    """
    fields = list(schema.fields)
    if table is not None:
        by_ours = {ours: raw for raw, ours in RAW_HEADERS[table].items()}
        fields = [StructField(by_ours[f.name], f.dataType, True) for f in fields if f.name in by_ours]
    with_corrupt = StructType(fields + [StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (
        spark.read.schema(with_corrupt)
        .options(**READ_OPTIONS)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("enforceSchema", table is None)
        .csv(path)
    )
    columns = {f.name: F.col(f.name) for f in fields}
    if table is not None:
        columns = {ours: F.col(raw) for ours, raw in by_ours.items()}
        columns["loaded_at"] = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    renamed = df.select(*[columns[f.name].alias(f.name) for f in schema.fields], CORRUPT_COLUMN)
    return _restore_empty(renamed, schema)
