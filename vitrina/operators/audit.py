"""Constraint audit of the catalog tables.

Parquet enforces no keys, so the source schema's constraints are checked as
queries: primary keys, unique keys, foreign keys, NOT NULL columns and text
length limits.  Each table is scanned once for all rules on its own rows and
joined once with its parent; the result has exactly one row per (table, rule)
with the number of offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.schemas import LIMITED_TEXT, TEXT_LIMIT

UNIQUE_KEYS = {"page": ("url", "category_id"), "product": ("url", "page_id"),
               "size": ("value", "product_id")}
FOREIGN_KEYS = {"page": ("category_id", "category"), "product": ("page_id", "page"),
                "size": ("product_id", "product")}
TABLE_ORDER = ("category", "page", "product", "size")


def _row_rules(name: str, table: DataFrame) -> DataFrame:
    """(table_name, rule, violations) of all rules that rows of one table can break alone, from a single scan.

    Grouping sets count the rows of each id, of each unique key and of the whole
    table side by side.
    """
    keys = UNIQUE_KEYS.get(name, ())
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in table.columns if c != "updated_at"])
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > TEXT_LIMIT, F.lit(False))
                                           for c in LIMITED_TEXT[name]])
    rows = table.select("id", *keys, missing.alias("missing"), too_long.alias("too_long"))
    sets = [("id",), *([keys] if keys else []), ()]
    counts = rows.groupingSets(sets, "id", *keys).agg(
        F.grouping("id").alias("no_id"), (F.grouping(keys[0]) if keys else F.lit(1)).alias("no_key"),
        F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("missing"), F.count_if("too_long").alias("too_long"))
    by_id, by_key, whole = F.col("no_id") == 0, F.col("no_key") == 0, F.col("no_id") + F.col("no_key") == 2
    found = {"primary_key": F.sum(F.when(by_id & ((F.col("n") > 1) | F.col("id").isNull()), F.col("n"))),
             "unique": F.sum(F.when(by_key & (F.col("n") > 1), F.col("n"))),
             "not_null": F.sum(F.when(whole, F.col("missing"))), "length": F.sum(F.when(whole, F.col("too_long")))}
    if not keys:
        del found["unique"]
    return counts.agg(*[F.coalesce(count, F.lit(0)).cast("bigint").alias(rule) for rule, count in found.items()]) \
        .select(F.lit(name).alias("table_name"), F.expr(
            f"stack({len(found)}, " + ", ".join(f"'{rule}', {rule}" for rule in found) + ") AS (rule, violations)"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for the 18 rules over the four tables."""
    parts = [_row_rules(name, tables[name]) for name in TABLE_ORDER]
    for name, (column, parent) in FOREIGN_KEYS.items():
        parent_ids = tables[parent].select(F.col("id").alias(column)).distinct()
        orphans = tables[name].select(column).join(parent_ids, column, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def _sql_rules() -> str:
    text = {name: " OR ".join(f"coalesce(length({c}) > {TEXT_LIMIT}, false)" for c in cols)
            for name, cols in LIMITED_TEXT.items()}
    columns = {
        "category": "id, url, created_at, is_done, retry, title, priority, last_page",
        "page": "id, url, created_at, is_done, category_id, retry",
        "product": "id, page_id, url, name_url, back_picture, colors, description_html, "
                   "description_text, front_picture, manufacturer, name, price_cleaned, "
                   "is_done, retry, created_at",
        "size": "id, product_id, available, value",
    }
    parts = []
    for name in TABLE_ORDER:
        parts.append(f"SELECT '{name}' AS table_name, 'primary_key' AS rule, "
                     f"CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR id IS NULL), 0) AS BIGINT) AS violations "
                     f"FROM (SELECT id, count(*) AS n FROM {name} GROUP BY id)")
        if name in UNIQUE_KEYS:
            keys = ", ".join(UNIQUE_KEYS[name])
            parts.append(f"SELECT '{name}', 'unique', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
                         f"FROM (SELECT count(*) AS n FROM {name} GROUP BY {keys})")
        if name in FOREIGN_KEYS:
            column, parent = FOREIGN_KEYS[name]
            parts.append(f"SELECT '{name}', 'foreign_key', count(*) FROM {name} t "
                         f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{column})")
        nulls = " OR ".join(f"{c} IS NULL" for c in columns[name].split(", "))
        parts.append(f"SELECT '{name}', 'not_null', count(*) FILTER (WHERE {nulls}) FROM {name}")
        parts.append(f"SELECT '{name}', 'length', count(*) FILTER (WHERE {text[name]}) FROM {name}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_AUDIT_SQL = _sql_rules()
