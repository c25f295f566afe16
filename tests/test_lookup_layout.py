"""Lookups by day, room or device open few files of one layout, and lose no row."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.layout import deal_into_boxes, slices_per_column
from sensorlake.sinks.lookup_table import LookupTable

COLUMNS = ["day", "room", "device"]


def lay_out(spark, folder, rows, files):
    stored = f"{folder}/in"
    spark.createDataFrame(rows, "day date, room string, device string").write.parquet(stored)
    table = LookupTable(spark, f"{folder}/t", COLUMNS)
    table.replace(deal_into_boxes(spark.read.parquet(stored), COLUMNS, files, "file_id"), ["device"])
    return table


def test_number_of_slices():
    assert slices_per_column(64, 3) == [4, 4, 4] and slices_per_column(1, 3) == [1, 1, 1]
    assert slices_per_column(1000, 3) == [10, 10, 10] and slices_per_column(7, 1) == [7]


def test_skewed_rows_with_copies_and_nulls(spark, tmp_path):
    # Made-up readings: one device has a third of all rows, all exact copies; rooms may be missing or empty.
    day = lambda n: dt.date(2026, 3, 1 + n)
    rows = [(day(3), "hall", "busy")] * 2000
    rows += [(day(i % 9), (None, "", "a", "b", "é", "hall")[i * 7 % 6], f"d{i * i % 83}") for i in range(4000)]
    table = lay_out(spark, tmp_path, rows, 64)
    found = table.read().collect()
    assert Counter(tuple(r[:3]) for r in found) == Counter(rows)
    sizes = Counter(r.file_id for r in found)
    assert 50 <= len(sizes) <= 64 and max(sizes.values()) < 2.5 * len(rows) / len(sizes)
    holders = defaultdict(set)
    for r in found:
        for column in COLUMNS:
            holders[column, r[column]].add(str(r.file_id))
    report = {(r.column_name, r.lookup_value): r for r in table.lookup_report().collect()}
    assert set(report) == {(c, str(v)) for c, v in holders if v is not None}
    for (column, value), files in holders.items():
        if value is not None:
            row = report[column, str(value)]
            assert row.row_count == sum(r[COLUMNS.index(column)] == value for r in rows) and row.files_total == len(sizes)
            assert files <= set(table.files_with(column, value)) and row.files_read == len(table.files_with(column, value))
    assert table.lookup("room", "").count() == sum(r[1] == "" for r in rows)
    assert table.lookup("device", "nobody").count() == 0


@pytest.mark.parametrize("rooms", [4, 5, 7])
def test_few_frequent_values(spark, tmp_path, rooms):
    rows = [(dt.date(2026, 3, 1 + i % 4), f"r{i // 4 % rooms}", f"d{i // 28 % 11}") for i in range(6160)]
    report = lay_out(spark, tmp_path, rows, 64).lookup_report().groupBy("column_name").agg(F.avg("files_read"), F.max("files_total")).collect()
    assert len(report) == 3 and all(read <= total / 2 for _, read, total in report)


def test_small_and_empty_tables(spark, tmp_path):
    assert [tuple(r) for r in lay_out(spark, f"{tmp_path}/one", [(None, None, "d")], 64).lookup_report().collect()] == [("device", "d", 1, 1, 1)]
    empty = lay_out(spark, f"{tmp_path}/none", [], 64)
    assert empty.read().count() == 0 and empty.lookup_report().count() == 0
