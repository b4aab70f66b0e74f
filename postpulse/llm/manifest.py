"""Merkle manifests: one digest that vouches for a data set, and proofs for single rows.

Every row is a leaf.  Leaves of one group, in order, are hashed three at a time
until one digest is left, the group's subroot; subroots are hashed alike to the
root.  The manifest is content-addressed: ``nodes`` maps a digest to the records
``digest -> children`` of the four levels below it, so that a descent needs one
join per four levels and no digest is asked for once per leaf.

A proof descends from the root by the base-3 digits of the row's rank, keeps the
children that are not on its way, and is then reversed: from the leaf up, what
stands left and right of each digest on its way to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.texts import saved

FAN = 3
LEVELS = 4
SPAN = FAN**LEVELS
RECORD_LIST = "array<struct<digest:string,children:array<string>>>"
RECORDS = "map<string,array<string>>"
PATH = "array<struct<before:string,after:string>>"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each framed by its length in bytes; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of several digests in a row."""
    return F.sha2(F.array_join(digests, ""), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, their place from 0 in the order of the given columns.

    Each task numbers its own rows of the sorted table; only a count per task is
    added up over all of them.
    """
    placed = saved(rows.orderBy(*order).withColumn("in_task", F.monotonically_increasing_id()))
    task = F.shiftright("in_task", 33)
    counts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    within = F.col("in_task") - F.shiftleft(task, 33)
    return placed.join(F.broadcast(before), task == F.col("task")).select(
        *rows.columns, (F.col("before") + within).alias("position")
    )


def _segment_root(digests: Column, alone: Column) -> Column:
    """The digest over up to ``SPAN`` neighbours, and the records below it.

    A segment that is ``alone`` in its tree ends where one digest is left; the
    others climb all levels, as their neighbours do.
    """
    def climb(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN))
        runs = F.transform(starts, lambda at: F.slice(nodes, at, FAN))
        records = F.transform(runs, lambda run: F.struct(joined_digest(run).alias("digest"), run.alias("children")))
        climbed = F.struct(
            F.transform(runs, joined_digest).alias("nodes"), F.concat(state["records"], records).alias("records")
        )
        return F.when(alone & (F.size(nodes) == 1), state).otherwise(climbed)

    start = F.struct(digests.alias("nodes"), F.array().cast(RECORD_LIST).alias("records"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, climb)


def _above(count: Column | int):
    """How many segments ``count`` nodes make."""
    return F.ceil(count / SPAN) if isinstance(count, Column) else -(-count // SPAN)


def grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Hash the trees of ``tree, n, rank, digest`` (``n`` nodes each) up to their roots.

    Returns the roots (``tree, digest``) and, from the lowest levels up, tables of
    the records by digest (``digest, records``).  Each step writes what it has
    built, 1/81 of the step before.
    """
    stores, largest = [], nodes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.select("tree", "n", "rank", "digest")
    while largest > 1:
        alone = F.col("n") <= SPAN
        segments = nodes.groupBy("tree", "n", F.expr(f"rank div {SPAN}").alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("found")
        )
        built = segments.select("tree", "n", "rank", _segment_root(F.col("found.digest"), alone).alias("top"))
        # Equal rows make equal nodes, of which one record is enough.
        records = F.map_from_entries(F.array_distinct("top.records")).alias("records")
        built = saved(built.select("tree", "n", "rank", F.col("top.nodes")[0].alias("digest"), records))
        stores.append(built.where(F.size("records") > 0).select("digest", "records"))
        nodes, largest = built.select("tree", _above(F.col("n")).alias("n"), "rank", "digest"), _above(largest)
    return nodes.select("tree", "digest"), stores


def _descent(top: Column, records: Column, rank: Column, n: Column) -> Column:
    """From a segment's top to the node of a rank: its ``digest``, and its ``path`` from the node up."""
    powers = F.array(*[F.lit(FAN**k) for k in range(LEVELS)])
    height = sum((F.when(n > FAN**k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))

    def step(state: Column, level: Column) -> Column:
        children = records[state["digest"]]
        digit = (F.floor(rank / powers[level]) % FAN).cast("int")
        beside = F.struct(
            F.array_join(F.slice(children, 1, digit), "").alias("before"),
            F.array_join(F.slice(children, digit + 2, FAN), "").alias("after"),
        )
        return F.struct(children[digit].alias("digest"), F.concat(F.array(beside), state["path"]).alias("path"))

    start = F.struct(top.alias("digest"), F.array().cast(PATH).alias("path"))
    levels = F.when(height > 0, F.sequence(height - 1, F.lit(0), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, start, step)


def descend(requests: DataFrame, roots: DataFrame, stores: list[DataFrame]) -> DataFrame:
    """``requests`` (``tree, n, rank`` and more) with the ``digest`` found at their rank and its ``path``.

    ``roots`` has ``tree, digest, path``, where ``path`` leads on from the tree's
    root.  Requests below one segment descend together: the levels above see each
    segment once.
    """
    if not stores:
        return requests.join(roots, "tree")
    others = [c for c in requests.columns if c not in ("tree", "n", "rank")]
    segments = requests.groupBy("tree", "n", F.expr(f"rank div {SPAN}").alias("segment")).agg(
        F.collect_list(F.struct("rank", *others)).alias("asked")
    )
    tops = segments.select("tree", _above(F.col("n")).alias("n"), F.col("segment").alias("rank"))
    tops = saved(descend(tops, roots, stores[1:]).select("tree", F.col("rank").alias("segment"), "digest", "path"))
    # A tree of one node has no records: its root is the node.  Equal segments share theirs.
    known = tops.join(stores[0].dropDuplicates(["digest"]), "digest", "left").withColumnRenamed("digest", "top").withColumnRenamed("path", "onward")
    # Descending before the rows part keeps the records from being copied for each of them.
    found = F.transform("asked", lambda one: F.struct(
        one.alias("one"), _descent(F.col("top"), F.col("records"), one["rank"], F.col("n")).alias("found")
    ))
    rows = segments.join(known, ["tree", "segment"]).select("tree", "n", "onward", F.inline(found))
    return rows.select(
        "tree", "n", "one.*", F.col("found.digest").alias("digest"), F.concat("found.path", "onward").alias("path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, from the leaf up, left to right."""
    return joined_digest(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])))


def proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all and the ``path`` between.

    ``leaves`` has the row's digest as ``leaf``.  Groups come in ascending order,
    null first, and rows in that of ``order``; rows equal in both come by digest.
    No rows give no proofs.
    """
    leaves = saved(leaves.withColumn("row_number", F.monotonically_increasing_id()))
    placed = numbered(leaves, [group, order, "leaf", "row_number"]).drop("row_number")
    # The first position of a group names its tree and keeps the order of the groups.
    trees = placed.groupBy(F.col(group).alias("tree_group")).agg(F.min("position").alias("tree"), F.count("*").alias("n"))
    ranked = saved(
        placed.join(trees, F.col(group).eqNullSafe(F.col("tree_group")))
        .withColumn("rank", F.col("position") - F.col("tree")).drop("position", "tree_group")
    )
    subroots, leaf_stores = grow(ranked.withColumnRenamed("leaf", "digest"))
    groups = numbered(subroots, ["tree"])
    groups = saved(groups.select(
        F.lit(0).alias("tree"), F.lit(groups.count()).alias("n"), F.col("position").alias("rank"),
        "digest", F.col("tree").alias("group_tree"),
    ))
    top, group_stores = grow(groups)
    tops = top.select("tree", "digest", F.array().cast(PATH).alias("path"))
    entered = descend(groups.drop("digest"), tops, group_stores)
    entered = saved(entered.select(F.col("group_tree").alias("tree"), "digest", "path"))
    found = descend(ranked, entered, leaf_stores)
    ends = entered.select("tree", F.col("digest").alias("subroot"))
    root = top.select(F.col("digest").alias("root"))  # a single row
    return found.join(ends, "tree").crossJoin(F.broadcast(root)).drop("tree", "n", "rank", "digest")


def audited(documents: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    Each row of ``documents`` has the original's fields and a struct ``received``
    with those of its copy.  ``folded_root`` is what the copy's digest leads to
    along the original's path; the copy is ``verified`` if that is the root.
    Null fields differ from empty ones.  Repeated rows are leaves of their own.
    """
    leaves = documents.select(
        "doc_id", "source",
        row_digest([F.col(f) for f in DOCUMENT_FIELDS]).alias("leaf"),
        row_digest([F.col("received")[f] for f in DOCUMENT_FIELDS]).alias("received_leaf"),
    )
    found = proofs(leaves, "source", "doc_id").withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
