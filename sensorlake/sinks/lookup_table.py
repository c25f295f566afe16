"""A versioned table whose readers open only the files that can hold what they look up.

Each file has a number. Beside the files lies a small table with the least and greatest
value of every lookup column in each, one row per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .versioned_table import PartitionedTable

BOUNDS = "bounds"


class LookupTable(PartitionedTable):
    """Rows carry ``file_id``, the number of their file; ``columns`` can be looked up."""

    partition_type = "int"

    def __init__(self, spark: SparkSession, root: str, columns: list[str]):
        super().__init__(spark, root, "file_id")
        self.columns = columns

    def write_partitions(self, df: DataFrame, sort_cols: list[str], rows_per_file: int | None = None) -> dict[str, str]:
        """Write one file per ``file_id``, sorted by ``sort_cols``; the row counts are the caller's choice."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        self._written_schema = df.schema.json()
        files = (df.agg(F.max("file_id")).first()[0] or 0) + 1
        (df.repartitionById(files, F.col("file_id")).sortWithinPartitions("file_id", *sort_cols)
         .write.partitionBy("file_id").parquet(f"{folder}/files"))
        written = self.spark.read.schema(df.schema).parquet(f"{folder}/files")
        limits = [f(c).alias(f"{name}_{c}") for c in self.columns for name, f in (("least", F.min), ("greatest", F.max))]
        written.groupBy("file_id").agg(*limits).coalesce(1).write.parquet(f"{folder}/{BOUNDS}")
        numbers = [row[0] for row in self.spark.read.parquet(f"{folder}/{BOUNDS}").select("file_id").collect()]
        return {BOUNDS: f"{folder}/{BOUNDS}", **{str(n): f"{folder}/files/file_id={n}" for n in numbers}}

    def read(self, files: list[str] | None = None, version: int | None = None) -> DataFrame:
        """All rows, or those of some ``files``."""
        names = set(self.partitions(version)) - {BOUNDS}
        return super().read(sorted(names if files is None else names & set(files)), version)

    def bounds(self) -> DataFrame:
        """One row per file: ``least_<column>`` and ``greatest_<column>`` of each lookup column."""
        return self.spark.read.parquet(self.partitions()[BOUNDS])

    def files_with(self, column: str, value) -> list[str]:
        """The files that may hold ``value`` in ``column``."""
        may_hold = F.lit(value).between(F.col(f"least_{column}"), F.col(f"greatest_{column}"))
        return [str(row[0]) for row in self.bounds().where(may_hold).select("file_id").collect()]

    def lookup(self, column: str, value) -> DataFrame:
        """The rows with ``value`` in ``column``, from the files that may hold it."""
        return self.read(self.files_with(column, value)).where(F.col(column) == F.lit(value))

    def lookup_report(self) -> DataFrame:
        """One row per lookup column and value that occurs: its rows, and how many of the table's files a lookup opens."""
        entry = lambda c, **more: F.struct(F.lit(c).alias("column_name"), *[F.col(v).cast("string").alias(k) for k, v in more.items()])
        groups = self.read().groupBy(*self.columns).agg(F.count(F.lit(1)).alias("held"))
        values = (groups.select(F.inline(F.array(*[entry(c, lookup_value=c) for c in self.columns])), "held")
                  .where(F.col("lookup_value").isNotNull())
                  .groupBy("column_name", "lookup_value").agg(F.sum("held").alias("row_count")))
        # Dates as text have the order of dates. The bounds have one row per file and column.
        bounds = self.bounds().select(F.inline(F.array(*[entry(c, least=f"least_{c}", greatest=f"greatest_{c}") for c in self.columns])))
        opened = values.join(F.broadcast(bounds.withColumnRenamed("column_name", "of")),
                             (F.col("column_name") == F.col("of")) & F.col("lookup_value").between(F.col("least"), F.col("greatest")))
        return opened.groupBy("column_name", "lookup_value", "row_count").agg(F.count(F.lit(1)).alias("files_read")).withColumn(
            "files_total", F.lit(len(self.partitions()) - 1).cast("bigint"))
