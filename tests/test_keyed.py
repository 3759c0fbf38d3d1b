"""Tables kept by key: newer versions win, and a stopped write loses nothing."""

import pytest
from pyspark.sql.types import StructType

from supplyflow.plans import keyed

SCHEMA = StructType().add("name", "string").add("version", "long").add("amount", "double")


@pytest.fixture
def table(spark, scratch):
    return keyed.KeyedTable(spark, scratch, SCHEMA, "name", "version")


def rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_newer_versions_win_over_many_merges(spark, table):
    assert rows(table) == []
    for k in range(keyed.MOST_FOLDERS + 3):
        landed = [("kept", -k, float(-k)), ("replaced", k, float(k)), (f"new {k}", 0, None)]
        table.merge(spark.createDataFrame(landed, SCHEMA))
        assert len(table._state()[1]) <= keyed.MOST_FOLDERS
    last = keyed.MOST_FOLDERS + 2
    expected = [("kept", 0, 0.0), ("replaced", last, float(last)), *((f"new {k}", 0, None) for k in range(last + 1))]
    assert rows(table) == sorted(expected)


@pytest.mark.parametrize("failing", ["rows/", "state-"])
def test_stopped_write_loses_nothing(spark, table, monkeypatch, failing):
    table.replace(spark.createDataFrame([("a", 1, 1.0), ("b", 1, 1.0)], SCHEMA))
    landed = spark.createDataFrame([("b", 2, 2.0)], SCHEMA)
    write = keyed.write_table

    def stops(df, path):
        if failing in path:
            df.sparkSession.createDataFrame([], "unfinished int").write.mode("overwrite").parquet(f"{path}/_temporary")
            raise OSError("stopped")
        write(df, path)

    monkeypatch.setattr(keyed, "write_table", stops)
    with pytest.raises(OSError):
        table.merge(landed)
    assert rows(table) == [("a", 1, 1.0), ("b", 1, 1.0)]
    monkeypatch.setattr(keyed, "write_table", write)
    table.merge(landed)
    assert rows(table) == [("a", 1, 1.0), ("b", 2, 2.0)]
