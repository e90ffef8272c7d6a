"""The six input tables of a case export, loaded lazily from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# File names (without '.parquet') of the staged or delivered input tables.
CASE_TABLES = ("opinion_clusters", "opinions", "citations", "dockets", "courts", "court_info")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class CaseTables:
    """The raw tables one case export is built from."""

    opinion_clusters: DataFrame
    opinions: DataFrame
    citations: DataFrame
    dockets: DataFrame
    courts: DataFrame
    court_info: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "CaseTables":
        return cls(**{name: read_table(spark, data_dir, name) for name in CASE_TABLES})

    def with_tables(self, **tables: DataFrame) -> "CaseTables":
        """A copy with some tables replaced, e.g. by a time-travel filter."""
        return replace(self, **tables)
