"""Joins of documents with a few of their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many narrow rows (under 100 bytes each) are sent to every task.
MOST_BROADCAST = 500_000


def narrow(table: DataFrame) -> DataFrame:
    """A checkpointed table of narrow rows, marked for broadcast if its counted size allows it.

    Joined with documents, it then leaves the texts where they are; a larger
    table is joined by a shuffle.
    """
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table
