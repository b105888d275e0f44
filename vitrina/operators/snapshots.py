"""Stored fetches: the newest usable document per URL.

A URL may have been fetched many times, with failures (NULL html), exact
repeats and late arrivals.  Every extraction reads the newest fetch with
html: greatest ``fetched_at``, then greatest html, then greatest
``html_after_click`` (NULL lowest).  That is one grouped ``max`` over a
struct, which Spark pre-aggregates inside each task, so even a URL fetched
very often leaves each task as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_latest(snapshot: DataFrame) -> DataFrame:
    """(url, fetched_at, html, html_after_click, fetches) per URL with any html.

    ``fetches`` counts every stored row of the URL, failures and repeats included.
    """
    newest = F.max(F.when(F.col("html").isNotNull(),
                          F.struct("fetched_at", "html", "html_after_click")))
    agg = snapshot.groupBy("url").agg(newest.alias("s"), F.count(F.lit(1)).alias("fetches"))
    return agg.filter(F.col("s").isNotNull()).select(
        "url", F.col("s.fetched_at").alias("fetched_at"), F.col("s.html").alias("html"),
        F.col("s.html_after_click").alias("html_after_click"), "fetches")


SNAPSHOT_LATEST_SQL = """
WITH ranked AS (
  SELECT url, fetched_at, html, html_after_click,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC,
                            html_after_click DESC NULLS LAST) AS rn
  FROM snapshot WHERE html IS NOT NULL)
SELECT r.url, r.fetched_at, r.html, r.html_after_click, c.fetches
FROM ranked r JOIN (SELECT url, count(*) AS fetches FROM snapshot GROUP BY url) c ON c.url = r.url
WHERE r.rn = 1
"""


def latest_for(snapshot, urls: DataFrame) -> DataFrame:
    """Newest usable document of each URL in ``urls`` (a one-column frame).

    ``snapshot`` is a frame of stored fetches, or a store of fetches that can
    look up URLs itself (``read_for``), such as a stream's bucketed log.
    """
    wanted = urls.select("url").distinct()
    if hasattr(snapshot, "read_for"):
        return snapshot_latest(snapshot.read_for(wanted))
    return snapshot_latest(snapshot.join(wanted, "url", "left_semi"))
