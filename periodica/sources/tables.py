"""Input tables of the payment-statistics archive and the stored long and wide tables.

``SourceTables`` reads the landed archive and its reference tables lazily from one folder
of Parquet files; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLE = "raw_snapshots"
REGISTRY_TABLE = "series_registry"
REPORTERS_TABLE = "reporters"
METRICS_TABLE = "metric_catalog"
SEARCH_TABLE = "search_terms"

LONG_TABLE = "observations_long"
WIDE_TABLE = "payments"


@dataclass(frozen=True)
class SourceTables:
    """Lazy readers for the tables of one archive folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @cached_property
    def version(self) -> str:
        """A digest of the names, sizes and times of the folder's files, read once.

        It changes when replies land or a reference table is edited. Only the files are
        listed; none is opened.
        """
        names = (RAW_TABLE, REGISTRY_TABLE, REPORTERS_TABLE, METRICS_TABLE, SEARCH_TABLE)
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load([os.path.join(self.folder, f"{name}.parquet") for name in names]))
        one = F.xxhash64("path", F.col("modificationTime").cast("long"), "length")
        return str(tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(one)).first()))

    @property
    def raw_snapshots(self) -> DataFrame:
        return self.table(RAW_TABLE)

    @property
    def series_registry(self) -> DataFrame:
        return self.table(REGISTRY_TABLE)

    @property
    def reporters(self) -> DataFrame:
        return self.table(REPORTERS_TABLE)

    @property
    def metric_catalog(self) -> DataFrame:
        return self.table(METRICS_TABLE)

    @property
    def search_terms(self) -> DataFrame:
        return self.table(SEARCH_TABLE)


ROLE_ORDER = ("incumbent", "challenger", "other")
MEASURE_ORDER = ("volume", "value")


def catalogue_metrics(metric_catalog: DataFrame) -> list[str]:
    """The declared metric names: incumbent, challenger, then other channels; volume first.

    The metric catalogue is a fixed reference table of a handful of rows, so reading it
    on the driver is bounded; it fixes the wide table's columns without a discovery job.
    """
    rows = metric_catalog.select("metric", "role", "measure").distinct().collect()

    def rank(row):
        role = ROLE_ORDER.index(row["role"]) if row["role"] in ROLE_ORDER else len(ROLE_ORDER)
        measure = (MEASURE_ORDER.index(row["measure"]) if row["measure"] in MEASURE_ORDER
                   else len(MEASURE_ORDER))
        return role, row["metric"].split("_")[0], measure, row["metric"]

    seen: list[str] = []
    for row in sorted(rows, key=rank):
        if row["metric"] not in seen:
            seen.append(row["metric"])
    return seen


def write_table(df: DataFrame, table_name: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a catalog table with the rows of ``df`` (never appends)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table_name)


def read_table(spark: SparkSession, table_name: str, keys: list[str] | None = None,
               order_col: str | None = "period") -> DataFrame:
    """Read a stored table back; ordered by ``keys`` and ``order_col`` for final output."""
    df = spark.table(table_name)
    order = [*(keys or []), *([order_col] if order_col else [])]
    return df.orderBy(*[F.col(c).asc() for c in order]) if order else df
