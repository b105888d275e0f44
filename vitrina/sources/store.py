"""Versioned catalog store on plain Parquet.

Parquet tables cannot be updated in place, so every change to the catalog is
computed with joins and written as a new version.  A version only holds the
tables that changed; its commit record maps every table name to the folder
that holds it, or to the versions of its buckets (``sources/buckets.py``), so
unchanged tables and buckets are never copied.  The record is written
after all table data, so a job that dies half way leaves an unreferenced
folder and the previous version stays current.  Records also carry the id of
the stream batch that produced them, which lets a replayed batch be skipped.

One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitrina.schemas import TABLES
from vitrina.sources.buckets import Buckets, bucket_paths, write_buckets
from vitrina.sources.catalog import Catalog, table_path


class CatalogStore:
    """A folder of catalog versions plus a commit log (``_log``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._head: dict | None = None
        self._batches: set[str] | None = None

    # -- reading ---------------------------------------------------------
    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                "version LONG, batch_id STRING, committed_at STRING, tables STRING"
            ).json(self.log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def head(self) -> dict | None:
        """The newest commit record, or None for an empty store.

        The store has one writer, so the record is read from the log once and
        then kept up to date by this object's own commits.
        """
        if self._head is not None:
            return self._head
        records = self._records()
        if records is None:
            return None
        rows = records.select("version", "batch_id", "committed_at", "tables").collect()
        if not rows:
            return None
        self._batches = {r["batch_id"] for r in rows if r["batch_id"]}
        row = max(rows, key=lambda r: r["version"]).asDict()
        row["tables"] = json.loads(row["tables"])
        self._head = row
        return row

    def version(self) -> int:
        head = self.head()
        return -1 if head is None else int(head["version"])

    def has_batch(self, batch_id: str) -> bool:
        if self.head() is None:
            return False
        return batch_id in (self._batches or set())

    def paths(self) -> dict[str, str | dict]:
        head = self.head()
        return {} if head is None else dict(head["tables"])

    def read(self, name: str, buckets: Iterable[int] | None = None, schema: str | None = None,
             tables: dict | None = None) -> DataFrame:
        """A table of the newest version, or of the commit record ``tables``.

        ``buckets`` limits a bucketed table to some of its buckets.  With a
        ``schema``, a table that is not in the store yet is an empty one.
        """
        found = self.paths() if tables is None else tables
        schema = TABLES.get(name.removeprefix("start_"), schema)
        if name not in found:
            if schema is None or tables is not None:
                raise KeyError(f"table {name!r} is not in store {self.root}")
            return self.spark.createDataFrame([], schema)
        record = found[name]
        paths = [record] if isinstance(record, str) else bucket_paths(self.root, record, buckets)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def catalog(self) -> Catalog:
        return Catalog(self.spark, None, **{n: self.read(n) for n in self.paths()})

    # -- writing ---------------------------------------------------------
    def _log(self, version: int, batch_id: str | None, tables: dict[str, str | dict]) -> None:
        committed = dt.datetime.now(dt.timezone.utc).isoformat()
        record = [(version, batch_id, committed, json.dumps(tables, sort_keys=True))]
        (self.spark.createDataFrame(
            record, "version LONG, batch_id STRING, committed_at STRING, tables STRING")
         .coalesce(1).write.mode("append").json(self.log_path))
        self._head = {"version": version, "batch_id": batch_id, "committed_at": committed,
                      "tables": dict(tables)}
        self._batches = (self._batches or set()) | ({batch_id} if batch_id else set())

    def register(self, sources: dict[str, str], batch_id: str | None = None) -> int:
        """Start (or extend) the store with existing tables, without copying.

        ``sources`` maps table names to catalog folders that hold
        ``<table>.parquet``.
        """
        tables = self.paths()
        tables.update({name: table_path(folder, name) for name, folder in sources.items()})
        version = self.version() + 1
        self._log(version, batch_id, tables)
        return version

    def commit(self, frames: dict[str, DataFrame | Buckets], batch_id: str | None = None,
               kept: dict[str, str] | None = None) -> int:
        """Write the changed tables, or their changed buckets, as one new version and record it.

        ``kept`` maps further names to tables whose state in this version they
        keep, whatever happens to the table later; nothing is copied for them.
        """
        version = self.version() + 1
        folder = f"{self.root}/v{version:08d}"
        tables = self.paths()
        for name, frame in frames.items():
            path = table_path(folder, name)
            if isinstance(frame, Buckets):
                tables[name] = write_buckets(frame, path, name, version, tables.get(name))
            else:
                frame.write.mode("overwrite").parquet(path)
                tables[name] = path
        tables.update({name: tables[table] for name, table in (kept or {}).items()})
        self._log(version, batch_id, tables)
        return version
