"""Clean the catalog: remove orphans and merge doubled rows, from categories down to sizes.

Each table is settled before the next one is compared.  Its survivor map says
for every row which row stands for it now; rows of the next table move to the
survivors of their parents, and only then show which of them are doubles.
Maps have a few numbers per row.  Doubles are found by counting, so a row
repeated very often leaves each task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.schemas import CATALOG_TABLES
from vitrina.session import checkpoint_root

#: Each table with its parent column and what makes two of its rows equal.
LEVELS = (("category", None, "url"), ("page", "category_id", "url"), ("product", "page_id", "url"),
          ("size", "product_id", "value"))


def _survivors(rows: DataFrame) -> DataFrame:
    """(id, parent_id, kept_id) of rows (id, parent_id, value, unfinished): equal rows are kept as one of them."""
    key = F.struct("parent_id", "value")
    doubles = rows.groupBy(key.alias("key")).agg(
        F.min(F.struct("unfinished", "id")).alias("best"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    joined = rows.join(doubles.select("key", F.col("best.id").alias("best")), key.eqNullSafe(F.col("key")), "left")
    return joined.select("id", "parent_id", F.coalesce("best", "id").alias("kept_id")).checkpoint()


def survivor_maps(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each catalog table (id, parent_id, kept_id) of all rows with a parent; orphans are left out.

    ``parent_id`` is the parent's id after the merges.  A finished row survives
    before others, then the smallest id.  Sizes of a merged product go with it,
    since its survivor has sizes of its own.
    """
    checkpoint_root(tables["category"].sparkSession)
    maps = {}
    above = None
    for name, parent, value in LEVELS:
        unfinished = ~F.col("is_done") if "is_done" in tables[name].columns else F.lit(False)
        rows = tables[name].select("id", (F.col(parent) if parent else F.lit(None).cast("long")).alias("parent"),
                                   F.col(value).alias("value"), unfinished.alias("unfinished"))
        if above is None:
            rows = rows.withColumnRenamed("parent", "parent_id")
        else:
            living = above.filter("id = kept_id") if name == "size" else above
            rows = rows.join(living.select(F.col("id").alias("parent"), F.col("kept_id").alias("parent_id")), "parent")
        above = maps[name] = _survivors(rows)
    return maps


def cleaned(tables: dict[str, DataFrame], maps: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalog tables without orphans and doubles; rows that stay change their parent's id only."""
    out = {}
    for name, parent, _ in LEVELS:
        stay = maps[name].filter("id = kept_id").select("id", F.col("parent_id").alias("_parent"))
        joined = tables[name].join(stay, "id")
        out[name] = joined.select(*[F.col("_parent").alias(c) if c == parent else F.col(c) for c in tables[name].columns])
    return out


def cleanup_report(tables: dict[str, DataFrame], maps: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, kept_id, parent_id) of every row there was.

    ``kept_id`` is the row's own id if it stays, its survivor's if it was merged and
    null if it was removed; ``parent_id`` is that of rows that stay.
    """
    parts = [tables[name].select("id").join(maps[name], "id", "left").select(
        F.lit(name).alias("table_name"), "id", "kept_id", F.when(F.col("id") == F.col("kept_id"), F.col("parent_id"))
        .alias("parent_id")) for name in CATALOG_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


CATALOG_CLEANUP_SQL = """
WITH c AS (SELECT id, first_value(id) OVER (PARTITION BY url ORDER BY is_done DESC, id) AS kept_id FROM category),
     pp AS (SELECT p.id, p.is_done, p.url, c.kept_id AS parent_id FROM page p JOIN c ON c.id = p.category_id),
     p AS (SELECT id, parent_id, first_value(id) OVER (PARTITION BY parent_id, url ORDER BY is_done DESC, id) AS kept_id
           FROM pp),
     rr AS (SELECT r.id, r.is_done, r.url, p.kept_id AS parent_id FROM product r JOIN p ON p.id = r.page_id),
     r AS (SELECT id, parent_id, first_value(id) OVER (PARTITION BY parent_id, url ORDER BY is_done DESC, id) AS kept_id
           FROM rr),
     s AS (SELECT s.id, r.id AS parent_id,
                  first_value(s.id) OVER (PARTITION BY s.product_id, s.value ORDER BY s.id) AS kept_id
           FROM size s JOIN r ON r.id = s.product_id AND r.id = r.kept_id)
SELECT 'category' AS table_name, id, kept_id, CAST(NULL AS BIGINT) AS parent_id FROM c
UNION ALL SELECT 'page', t.id, p.kept_id, CASE WHEN p.kept_id = t.id THEN p.parent_id END FROM page t LEFT JOIN p USING (id)
UNION ALL SELECT 'product', t.id, r.kept_id, CASE WHEN r.kept_id = t.id THEN r.parent_id END
          FROM product t LEFT JOIN r USING (id)
UNION ALL SELECT 'size', t.id, s.kept_id, CASE WHEN s.kept_id = t.id THEN s.parent_id END FROM size t LEFT JOIN s USING (id)
"""
