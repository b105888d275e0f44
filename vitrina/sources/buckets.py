"""Tables in hash buckets: a change rewrites only the buckets it touches.

A bucketed table is one folder for each bucket, and every bucket may stem from
another store version.  The commit record lists these versions, so an older
state of a table stays readable, and two states can be compared by reading only
the buckets in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a table's record says of a bucket without rows.
EMPTY = -1


def bucket_of(key: Column, count: int) -> Column:
    """The bucket, 0 to ``count`` - 1, of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


@dataclass
class Buckets:
    """New rows of the ``touched`` ones of ``count`` buckets; ``rows`` has a column ``bucket``.

    ``key`` says what the table is dealt by.  Tables dealt by the same key have
    matching rows in the same bucket.
    """

    rows: DataFrame
    touched: Iterable[int]
    count: int
    key: str


def write_buckets(change: Buckets, path: str, name: str, version: int, before: dict | None) -> dict:
    """Write the touched buckets below ``path`` and return the table's next record."""
    change.rows.repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(path)
    written = change.rows.sparkSession.read.schema(change.rows.schema).parquet(path)
    filled = {row["bucket"] for row in written.select("bucket").distinct().collect()}  # buckets, not rows
    versions = list(before["versions"]) if before else [EMPTY] * change.count
    for bucket in change.touched:
        versions[bucket] = version if bucket in filled else EMPTY
    return {"name": name, "key": change.key, "versions": versions}


def bucket_paths(root: str, record: dict, wanted: Iterable[int] | None = None) -> list[str]:
    """Folders of the wanted (or all) buckets of a table that have rows."""
    versions = record["versions"]
    return [f"{root}/v{versions[bucket]:08d}/{record['name']}.parquet/bucket={bucket}"
            for bucket in (range(len(versions)) if wanted is None else sorted(set(wanted))) if versions[bucket] != EMPTY]


def changed_buckets(old: dict[str, dict | str], new: dict[str, dict | str], names: Iterable[str]) -> list[int] | None:
    """Buckets in which one of the tables ``names`` differs between two commit records.

    None if their rows don't match by bucket, so that they have to be compared as a whole.
    """
    records = [tables.get(name) for tables in (old, new) for name in names]
    if not all(isinstance(record, dict) for record in records) \
            or len({(record["key"], len(record["versions"])) for record in records}) > 1:
        return None
    return [bucket for bucket in range(len(records[0]["versions"]))
            if any(old[name]["versions"][bucket] != new[name]["versions"][bucket]
                   or old[name]["name"] != new[name]["name"] for name in names)]
