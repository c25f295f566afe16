"""Date-partitioned Parquet tables that change by atomic version swaps.

Plain Parquet has no atomic replace, so a table is a set of partition
folders plus a numbered manifest naming the current folder of each date.
A maintenance job writes only the dates it changes, to new folders, and
then publishes a manifest that points the other dates at their old
folders. Publishing is one atomic create of the next manifest file (a
rename, which fails if another writer got there first). Readers resolve the
latest manifest, so they see the old or the new version, never a mix.

Superseded folders stay where they are for readers still using them, until
``vacuum`` gives up old versions: it removes their manifests, then every folder
that no remaining manifest names. Only what this table object wrote itself is
removed, which includes the leftovers of its failed changes. What other
processes wrote, or are still writing, is never touched.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import delete_folder

ROWS_PER_FILE = 2_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class PartitionedTable:
    """A table under ``root`` partitioned by ``partition_col`` (a date column)."""

    partition_type = "date"

    def __init__(self, spark: SparkSession, root: str, partition_col: str = "event_date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self._written_schema: str | None = None
        self._own_folders: set[str] = set()
        self._own_versions: set[int] = set()

    # manifests ---------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def versions(self) -> list[int]:
        """All versions that can still be read, oldest first."""
        fs, p = _fs(self.spark, self._manifest_dir())
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n.split(".")[0].isdigit())

    def version(self) -> int:
        return max(self.versions(), default=-1)

    def partitions(self, version: int | None = None) -> dict[str, str]:
        return self._manifest(self.version() if version is None else version).get("partitions", {})

    def through_batch(self, version: int) -> int:
        """The last streamed batch that this version holds; -1 for none."""
        return self._manifest(version).get("through_batch", -1)

    def _manifest(self, version: int) -> dict:
        if version < 0:
            return {}
        fs, p = _fs(self.spark, f"{self._manifest_dir()}/{version:09d}.json")
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def commit(self, partitions: dict[str, str], expected_version: int, through_batch: int = -1) -> int:
        """Publish a new version; fails if another writer published first."""
        new_version = expected_version + 1
        fs, final = _fs(self.spark, f"{self._manifest_dir()}/{new_version:09d}.json")
        _, tmp = _fs(self.spark, f"{self._manifest_dir()}/.tmp-{uuid.uuid4().hex}")
        schema = self._written_schema or self._manifest(expected_version).get("schema")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(
                {"partitions": partitions, "schema": schema, "through_batch": through_batch}, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(tmp, final):
            fs.delete(tmp, False)
            raise RuntimeError(f"table {self.root} changed concurrently (version {new_version} exists)")
        self._own_versions.add(new_version)
        return new_version

    def vacuum(self, keep: int) -> list[str]:
        """Give up all but the newest ``keep`` versions, free their disk space, and return the folders removed.

        Readers of the remaining versions are not disturbed. Not to be called between
        ``write_partitions`` and ``commit``: what was written then would count as a leftover.
        """
        if keep < 1:
            raise ValueError("at least the newest version must stay")
        for version in set(self.versions()[:-keep]) & self._own_versions:
            fs, manifest = _fs(self.spark, f"{self._manifest_dir()}/{version:09d}.json")
            fs.delete(manifest, False)
            self._own_versions.remove(version)
        needed = {path for version in self.versions() for path in self.partitions(version).values()}
        removed = []
        for folder in sorted(self._own_folders):
            fs, p = _fs(self.spark, folder)
            if not any(path.startswith(f"{folder}/") for path in needed):
                self._own_folders.remove(folder)
                removed.append(folder)
            elif fs.exists(p):
                parts = [f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory()]
                removed += [part for part in parts if part not in needed]
        for path in removed:
            delete_folder(self.spark, path)
        return removed

    # data --------------------------------------------------------------
    def write_partitions(self, df: DataFrame, sort_cols: list[str], rows_per_file: int = ROWS_PER_FILE) -> dict[str, str]:
        """Write ``df`` (which carries the partition column) into fresh folders.

        Rows are range-partitioned on the date and the sort columns, so each
        date lands in files of about ``rows_per_file`` rows, each sorted by the sort columns; Parquet
        min/max statistics then let range reads skip data.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        self._written_schema = df.schema.json()
        rows_of = dict(map(tuple, df.groupBy(self.partition_col).count().collect()))
        n = max(1, len(rows_of), -(-sum(rows_of.values()) // rows_per_file))
        (df.repartitionByRange(n, self.partition_col, *sort_cols)
         .sortWithinPartitions(self.partition_col, *sort_cols)
         .write.mode("overwrite").partitionBy(self.partition_col).parquet(folder))
        return {str(d): f"{folder}/{self.partition_col}={d}" for d in rows_of}

    def read(self, dates: list[str] | None = None, version: int | None = None) -> DataFrame:
        """Read the current version; ``dates`` limits the scan to those partitions.

        A table whose rows have all expired is empty.
        """
        parts = self.partitions(version)
        paths = [p for d, p in sorted(parts.items()) if dates is None or d in set(dates)]
        if not paths:
            schema = self._manifest(self.version() if version is None else version).get("schema")
            if schema is None:
                raise ValueError(f"table {self.root} was never written")
            return self.spark.createDataFrame([], StructType.fromJson(json.loads(schema)))
        bases = {p.rsplit("/", 1)[0] for p in paths}
        frames = [self.spark.read.option("basePath", b).parquet(*[p for p in paths if p.startswith(b + "/")])
                  for b in sorted(bases)]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.withColumn(self.partition_col, F.col(self.partition_col).cast(self.partition_type))

    def replace(self, df: DataFrame, sort_cols: list[str], keep_dates: set[str] | None = None) -> int:
        """Rewrite the table from ``df``, leaving ``keep_dates`` pointing at their current folders."""
        version = self.version()
        current = self.partitions(version)
        keep = {d: p for d, p in current.items() if keep_dates and d in keep_dates}
        if keep:
            df = df.where(~F.col(self.partition_col).cast("string").isin(list(keep)))
        written = self.write_partitions(df, sort_cols)
        return self.commit({**written, **keep}, version)
