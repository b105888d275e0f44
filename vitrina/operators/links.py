"""Groups of similar sets, linked through confirmed star-shaped candidate edges.

Sets that may be similar share a bucket.  Within a bucket each member is
compared with one hub only, so the work follows the number of members, not of
pairs.  The hub is the member whose buckets are fullest: among edited copies
that is the text they were made from.  Buckets that still hold several groups
get another hub, until a round links few of those it compared.  Members of
buckets that hold several groups even then, such as texts on one template, have
only been compared with hubs; all their similar pairs are found by their rarest
items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.prefixes import possible_pairs
from vitrina.session import shuffles_removed

#: Up to this many edges (two node names each) are sent to every task.
MOST_BROADCAST = 50_000

#: Hubs are worth another round while one in so many comparisons gives a link.
FEW = 10


def settled(table: DataFrame, rows_each: int = 50_000) -> DataFrame:
    """A checkpointed table in as few partitions as its rows need.

    Link tables are small and go through many joins; spread over every
    shuffle partition, each join would write thousands of nearly empty files.
    """
    table = table.checkpoint()
    return table.coalesce(table.count() // rows_each + 1)


def connected_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): label is the smallest node it reaches.

    Each round takes the smallest label next to a node and then that label's
    own label, so stars settle at once and long chains in a logarithmic
    number of rounds.
    """
    both = settled(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                     .select("node", F.least("node", "near").alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")) \
            .agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # Few labels have a lower one themselves; sent to the nodes, they leave a large group spread out.
        onward = settled(labels.filter("node != label").join(
            labels.select(F.col("label").alias("node")).distinct(), "node", "left_semi")
            .select(F.col("node").alias("label"), F.col("label").alias("next")))
        onward = F.broadcast(onward) if onward.count() <= MOST_BROADCAST else onward
        lower = settled(lower.join(onward, "label", "left").select(
            "node", "old", F.least("label", "next").alias("label")))
        labels = lower.select("node", "label")
        if lower.filter(F.col("old") != F.col("label")).isEmpty():
            return labels


def shared_buckets(member: DataFrame) -> DataFrame:
    """(bucket, node, size) of the members (bucket, node) of buckets with two members or more."""
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return settled(member.join(shared, "bucket").select("bucket", "node", "size"))


def _compared(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, hub, linked) for every edge, by the full sets of both ends.

    Later rounds have few edges; sent to every task, they leave all sets that
    take no part where they are.
    """
    edges = settled(edges)
    own = sets.select("node", F.col("items").alias("own"))
    other = sets.select(F.col("node").alias("hub"), F.col("items").alias("other"))
    if edges.count() <= MOST_BROADCAST:
        other = other.join(F.broadcast(edges.select("hub").distinct()), "hub", "left_semi")
        edges = F.broadcast(edges)
    common = edges.join(own, "node").join(other, "hub").select(
        "node", "hub", (F.size("own") + F.size("other")).alias("total"),
        F.size(F.array_intersect("own", "other")).alias("common"))
    return settled(common.select("node", "hub", (
        F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("total") - F.col("common"))).alias("linked")))


def similar_groups(member: DataFrame, sets: DataFrame, percent: int, complete: bool = False) -> DataFrame | None:
    """(node, label) of every node linked with another one; None without any link.

    ``member`` comes from ``shared_buckets`` and ``sets`` has each of its nodes'
    distinct ``items``.  Two nodes are linked when their sets' Jaccard
    similarity is ``percent`` / 100 or more.  With ``complete``, similar pairs are
    found among all ``sets``, also where two share no bucket; the buckets then
    only save work on large groups.
    """
    with shuffles_removed(sets.sparkSession):
        return _linked_groups(member, sets, percent, complete)


def _labelled(member: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(bucket, member, node, label) of bucket members; a node without links is its own label."""
    state = member.select("bucket", "member", F.col("member.node").alias("node"))
    if labels is None:
        return state.withColumn("label", F.col("node"))
    return state.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _linked_groups(member: DataFrame, sets: DataFrame, percent: int, complete: bool) -> DataFrame | None:
    fullness = member.groupBy("node").agg(F.sum("size").alias("fullness"))
    member = settled(member.join(fullness, "node").select("bucket", F.struct("fullness", "node").alias("member")))
    links = tried = labels = None
    while True:
        state = _labelled(member, labels)
        hubs = state.groupBy("bucket").agg(
            F.max_by(F.struct("node", "label"), "member").alias("hub"),
            F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        edges = state.join(hubs, "bucket").filter("label != hub.label") \
            .select("node", F.col("hub.node").alias("hub")).distinct()
        if tried is not None:
            edges = edges.join(tried, ["node", "hub"], "left_anti")
        checked = _compared(edges, sets, percent)
        # A hub has met its whole bucket, and buckets of one group have nothing left to find.
        member = settled(member.join(hubs.select("bucket", F.col("hub.node").alias("met")), "bucket")
                         .filter("member.node != met").drop("met"))
        found = checked.filter("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        labels = connected_labels(links)
        if FEW * found.count() < checked.count():
            break
        pairs = checked.select("node", "hub")
        tried = pairs if tried is None else tried.union(pairs)

    if complete:
        # Hashes suffice to find pairs, and take less room in the join than long items.
        own = sets.select("node", F.transform("items", lambda item: F.xxhash64(item)).alias("items"))
        own = own if labels is None else own.join(labels, "node", "left")
        own = own.withColumn("label", F.col("node") if labels is None else F.coalesce("label", "node"))
    else:
        state = _labelled(member, labels)
        several = state.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
            .filter("low < high")
        left = settled(state.join(several, "bucket", "left_semi").select("node", "label").distinct())
        count = left.count()
        if not count:
            return labels
        own = sets.join(F.broadcast(left) if count <= MOST_BROADCAST else left, "node").select("node", "label", "items")
    found = _compared(possible_pairs(own, percent), sets, percent).filter("linked") \
        .select(F.col("node").alias("a"), F.col("hub").alias("b"))
    if found.isEmpty():
        return labels
    return connected_labels(found if links is None else links.union(found))
