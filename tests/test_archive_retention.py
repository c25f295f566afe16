"""Daily retention frees disk space and leaves the kept versions readable."""

import datetime as dt
import math
import pathlib

import pytest

from sensorlake.operators import maintenance as M
from sensorlake.operators.decode import parse_messages
from sensorlake.sinks.versioned_table import PartitionedTable
from sensorlake.sources import tables as T

ROW = "device_id string, sensor_type string, timestamp timestamp, event_date date"


def rows(spark, *days):
    at = [dt.datetime(2026, 3, day, 12) for day in days]
    return spark.createDataFrame([(f"d{t.day}", "temperature", t, t.date()) for t in at], ROW)


def folders(table):
    return {f"{p.parent.parent.name}/{p.parent.name}" for p in pathlib.Path(table.root, "data").rglob("*.parquet")}


def held(table, version=None):
    return sorted(r.device_id for r in table.read(version=version).collect())


def test_vacuum_removes_what_no_version_needs(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/t")
    add = lambda *days, until=None: M.add_and_expire(table, rows(spark, *days), "timestamp", M.RAW_SORT, until)
    add(1, 2, 5)
    add(2, 3)
    old = table.read(version=1)
    add(4, until=dt.datetime(2026, 3, 2, 12))
    assert table.vacuum(2) != [] and table.versions() == [1, 2]
    assert held(table) == ["d3", "d4", "d5"] and sorted(r.device_id for r in old.collect()) == ["d1", "d2", "d2", "d3", "d5"]
    table.vacuum(1)
    needed = {"/".join(p.split("/")[-2:]) for p in table.partitions().values()}
    assert folders(table) == needed and table.vacuum(1) == [] and held(table) == ["d3", "d4", "d5"]
    with pytest.raises(ValueError):
        table.vacuum(0)


def test_failed_change_leaves_the_last_version_whole(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, f"{tmp_path}/t")
    M.add_and_expire(table, rows(spark, 1), "timestamp", M.RAW_SORT)
    whole = folders(table)
    with monkeypatch.context() as broken:
        broken.setattr(table, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.add_and_expire(table, rows(spark, 1, 2), "timestamp", M.RAW_SORT)
    assert held(table) == ["d1"] and folders(table) > whole
    other = PartitionedTable(spark, table.root)
    assert other.vacuum(1) == []  # not its own files
    table.vacuum(1)
    assert folders(table) == whole and held(table) == ["d1"]
