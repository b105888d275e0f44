"""Typed scans of the catalog tables.

A catalog folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Scans declare the schema, so Spark reads
only footers and the columns a plan asks for; filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a catalog folder with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Catalog:
    """Lazy accessor for the tables of one catalog folder.

    ``Catalog(spark, root).page`` reads ``<root>/page.parquet`` on first use.
    Tables can be overridden with DataFrames, which lets a job run on the
    output of another job without writing it first.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not in this catalog")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        merged = dict(self._frames)
        merged.update(frames)
        return Catalog(self.spark, self.root, **merged)
