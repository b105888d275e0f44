"""Progress counts kept current as catalog versions are committed.

The stream source is the commit log of a catalog store (one JSON record per
committed version).  A refresh compares the newest version with the one it
counted last.  Where page and product lie in matching buckets, only buckets that
differ are read: their categories' counts go down by the old rows and up by
the new ones.  Other tables are counted anew.

The status document is published next to the counts, also as a one-line JSON text
file (``status.json``) for the monitor to poll.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.text import progress_pct
from vitrina.operators import reports
from vitrina.session import checkpoint_root
from vitrina.sources.buckets import changed_buckets
from vitrina.sources.store import CatalogStore
from vitrina.streaming.common import run_stream

LOG_SCHEMA = "version LONG, batch_id STRING, committed_at STRING, tables STRING"
PROGRESS_SCHEMA = "category_id long, done long, total long, pct int"


def progress(spark: SparkSession, catalog_store_root: str, store_root: str,
             trigger: str | None = "5 seconds") -> tuple[StreamingQuery, CatalogStore]:
    """Refresh progress (and the status document) for each new committed version."""
    watched = CatalogStore(spark, catalog_store_root)
    store = CatalogStore(spark, store_root)
    commits = spark.readStream.schema(LOG_SCHEMA).json(watched.log_path)

    def counts(tables: dict, buckets: list[int] | None, sign: int) -> DataFrame:
        found = reports.category_progress(watched.read("page", buckets, tables=tables),
                                          watched.read("product", buckets, tables=tables))
        return found.select("category_id", (sign * F.col("done")).alias("done"), (sign * F.col("total")).alias("total"))

    def handle(batch: DataFrame, tag: str) -> dict[str, DataFrame]:
        newest = batch.orderBy(F.desc("version")).limit(1).collect()
        if not newest:
            return {}
        tables = json.loads(newest[0]["tables"])
        counted = store.read("counted", schema="tables string").first()
        before = json.loads(counted["tables"]) if counted else {}
        changed = changed_buckets(before, tables, ("page", "product"))
        old = store.read("progress", schema=PROGRESS_SCHEMA)
        if changed is None:
            table = counts(tables, None, 1)
        elif changed:
            moved = counts(tables, changed, 1).unionByName(counts(before, changed, -1)).groupBy("category_id") \
                .agg(F.sum("done").alias("done"), F.sum("total").alias("total")).filter("done != 0 or total != 0")
            table = old.drop("pct").unionByName(moved).groupBy("category_id") \
                .agg(F.sum("done").alias("done"), F.sum("total").alias("total")).filter("total != 0")
        else:
            table = old
        table = table.withColumn("pct", progress_pct("done", "total"))
        checkpoint_root(spark)
        table = table.checkpoint()
        status = reports.status_json(table)
        # The polled document itself: one JSON text file, replaced on each refresh.
        status.coalesce(1).write.mode("overwrite").text(f"{store.root}/status.json")
        return {"progress": table, "status": status,
                "counted": spark.createDataFrame([(newest[0]["tables"],)], "tables string")}

    return run_stream(commits, "progress", store, handle, trigger), store
