"""A manifest of a dataset as trees of digests, by which any single row can be checked later.

Every row is a leaf. The leaves of a group form a tree in which each run of ``arity`` neighbours is
digested into one parent; the tops of all groups form one more tree in the same way. Someone who holds
only the root can check a row with the digests of its siblings on the way up.

Rows are numbered in their group, so a node can compute where its siblings are: every level is joined
with itself by shifted numbers, and the first node of each run emits the parent. No task holds a group,
and all work above the leaves adds up to less than the work on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.session import write_table

EMPTY = "cast('' as binary)"
PATH = "array<struct<before:binary,after:binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in lower-case hex of a row: per column its length in UTF-8 bytes, a colon and the value; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hex_text(digests: Column) -> Column:
    """Binary digests as the lower-case hex text that goes into other digests."""
    return F.lower(F.hex(digests))


def _parent(*digests: Column) -> Column:
    return F.unhex(F.sha2(hex_text(F.concat(*digests)), 256))


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a binary leaf digest leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: _parent(beside["before"], node, beside["after"]))


def path_digest(path: Column) -> Column:
    """SHA-256 in lower-case hex of all siblings in ``path``, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: hex_text(F.concat(beside["before"], beside["after"]))), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``at``, their place in their ``tree`` by ``order``, and ``n``, the tree's number of rows.

    Ranges of rows are sorted side by side; a range's rows then move up by the rows of its tree before it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ranges = write_table(ranges.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "tree-ranges")
    cells = ranges.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        "tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(Window.partitionBy("tree")).alias("n")
    )
    moved = ranges.join(cells, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift"))
    return write_table(moved.drop("part", "place", "shift"), "tree-leaves")


def _beside(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests of their run's other nodes, ``before`` and ``after`` them."""
    out, slot, before, after = nodes, F.col("at") % arity, [], []
    for shift in range(1, arity):
        sibling = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("at") - slot + (slot + shift) % arity
        others = nodes.select("tree", F.col("at").alias("other"), F.col("digest").alias(f"digest_{shift}"))
        out = out.withColumn("other", sibling).join(others, ["tree", "other"], "left").drop("other")
        digest, wraps = F.coalesce(f"digest_{shift}", F.expr(EMPTY)), slot + shift >= arity
        before.append(F.when(wraps, digest).otherwise(F.expr(EMPTY)))
        after.append(F.when(~wraps, digest).otherwise(F.expr(EMPTY)))
    return out.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], dict[int, DataFrame]]:
    """All levels of the trees over ``nodes``, and the trees' tops by their height."""
    # A tree of n leaves is as high as n - 1 has digits in the base of its arity: a few values at most.
    height = F.when(F.col("n") == 1, 0).otherwise(F.length(F.conv(F.col("n") - 1, 10, arity)))
    heights = {row["height"] for row in nodes.where("at = 0").select(height.alias("height")).distinct().collect()} or {0}
    levels, tops = [], {}
    for level in range(max(heights) + 1):
        if level in heights:
            tops[level] = nodes.where("n = 1")
        if level < max(heights):
            levels.append(write_table(_beside(nodes.where("n > 1"), arity), "tree-level"))
            nodes = levels[-1].where(F.col("at") % arity == 0).select(
                "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"), _parent(F.col("digest"), F.col("after")).alias("digest")
            )
    return levels, tops


def _descend(levels: list[DataFrame], tops: dict[int, DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """Every leaf with ``path``: its siblings, those of its parent and so on, then the path of its tree's top.

    ``above``: tree, path and further columns for the top of each tree, which its leaves inherit.
    """
    inherited = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for level in range(len(levels), -1, -1):  # the highest level has tops only
        here = tops[level].join(above, "tree") if level in tops else None
        if found is not None:
            up = found.select("tree", F.col("at").alias("parent"), F.col("path").alias("up"), *inherited)
            nodes = levels[level].withColumn("parent", F.floor(F.col("at") / arity)).join(up, ["tree", "parent"])
            path = F.concat(F.array(F.struct("before", "after")), F.col("up"))
            nodes = nodes.withColumn("path", path).drop("parent", "before", "after", "up")
            here = nodes if here is None else here.unionByName(nodes)
        found = here
    return found


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None, arity: int = 3) -> DataFrame:
    """The manifest of a ``documents`` table, with one tree per source and leaves by ascending doc_id.

    Returns one row per input row: doc_id, leaf, subroot (the top of the source's tree), root, path (the
    siblings on the way to the root, for ``fold_path``) and received_leaf: the digest of the row as it
    reached somebody, for which ``received`` replaces columns by what arrived. All digests are binary.

    Null values have a digest of their own, a null source is a source, and columns beyond doc_id, source,
    lang, n_chars and text are ignored. Rows that repeat a doc_id are ordered by their digest. A source with
    one row has that row's leaf as subroot. An empty table gives an empty result.
    """
    names = ("doc_id", "source", "lang", "n_chars", "text")
    leaf = row_digest(*map(F.col, names))
    arrived = row_digest(*[(received or {}).get(c, F.col(c)) for c in names])
    # Null comes first, and the mark before other names keeps their order.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), F.unhex(leaf).alias("digest"), F.unhex(arrived).alias("received_leaf"))
    # The last key only spreads equal rows over ranges.
    leaves = write_table(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    levels, tops = _climb(_numbered(leaves, "doc_id", "digest", "row"), arity)

    subroots = [top.select(F.col("tree").alias("name"), "digest") for top in tops.values()]
    forest = subroots[0]
    for more in subroots[1:]:
        forest = forest.union(more)
    forest_levels, forest_tops = _climb(_numbered(write_table(forest.withColumn("tree", F.lit("")), "subroots"), "name"), arity)
    top = next(iter(forest_tops.values())).select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = _descend(forest_levels, forest_tops, top, arity)
    above = write_table(above.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "source-paths")
    found = _descend(levels, tops, above, arity)
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "received_leaf")
