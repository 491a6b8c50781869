"""Near-duplicate documents by order min-hash.

A document is its runs of five words, each labelled with how often it has occurred before. Each
sketch takes the two smallest labelled runs under one hash function and keeps the order in which
they stand in the text, so documents agree on it only if they share content in the same order.
Documents that agree on a sketch are compared by banded alignment with two of them: the best connected
one and one drawn anew for each sketch. Links between documents then form groups.

That joins most near copies cheaply, however many there are. The rest is found exactly: two documents
that are alike enough must share one of their rarest runs, so all pairs from different groups that do
are compared as well.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.text import fold_case, mix, shingles, slices, text_bytes, word_hashes
from gridmill.operators.components import connected_components
from gridmill.session import write_table

WIDTH = 5
SKETCHES = 12

#: Counters for how common runs are. Runs in the same counter count together, which costs time only.
_COUNTER_BITS = 18


def _runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    raw, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        words, first = word_hashes(fold_case(raw[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a])
        yield a, b, *shingles(words, first, WIDTH)


def _labelled(runs: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each run mixed with its number among equal runs of the same document."""
    own = runs ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    number = np.empty(len(own), np.uint64)
    number[order] = np.arange(len(own)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return runs + mix(number)


def order_sketches(runs: np.ndarray, first: np.ndarray, n_sketches: int = SKETCHES) -> np.ndarray:
    """For each document with runs, its sketches: the two smallest labelled runs in text order, hashed."""
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    start, sizes = first[filled], sizes[filled]
    out = np.zeros((len(filled), n_sketches), np.uint64)
    if not len(filled):
        return out
    doc = np.repeat(np.arange(len(filled)), sizes)
    labelled, last = _labelled(runs, doc), np.uint64(2**64 - 1)
    for k, salt in enumerate(mix(np.arange(1, n_sketches + 1, dtype=np.uint64))):
        values = (labelled ^ salt) * np.uint64(0x9FB21C651E98DF25)
        values ^= values >> np.uint64(31)
        places = []
        for _ in range(2):
            smallest = np.flatnonzero(values == np.minimum.reduceat(values, start)[doc])
            places.append(smallest[np.searchsorted(smallest, start)])
            values[places[-1]] = last
        one, two = labelled[np.minimum(*places)], labelled[np.maximum(*places)]
        out[:, k] = mix(mix(one + np.uint64(k)) + np.where(sizes > 1, two, np.uint64(0)))
    return out


def _whole(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two hashes of each document's full sequence of runs; equal for equal sequences."""
    at = np.arange(len(runs)) - np.repeat(first[:-1], np.diff(first))
    out = np.zeros((len(first) - 1, 2), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    for k in range(2):
        if len(filled):
            out[filled, k] = np.add.reduceat(mix(runs + mix(at.astype(np.uint64) * np.uint64(2) + np.uint64(k))), first[filled])
    return out


def sketch_documents(docs: DataFrame, n_sketches: int = SKETCHES) -> DataFrame:
    """doc_id, whole (equal for documents with the same words) and sketches (none without a word)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, runs, first in _runs(batch.column("text")):
                whole = [v.tobytes() for v in _whole(runs, first)]
                sketches = order_sketches(runs, first, n_sketches).view(np.int64)
                ends = np.concatenate(([0], np.cumsum(np.diff(first) > 0))) * n_sketches
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sketches.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(whole, pa.binary()), lists], ["doc_id", "whole", "sketches"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, whole binary, sketches array<long>")


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs that an alignment of both documents matches, as a share of all their runs.

    Exact from ``least`` on; below it the result may be 0. Pairs that reach ``least`` leave few runs
    unmatched, which bounds how far the alignment can stray from the diagonal.
    """
    total = len(a) + len(b)
    needed = math.ceil(least * total / (1 + least) - 1e-9)
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    n = min(len(a), len(b))
    head = n if (a[:n] == b[:n]).all() else int(np.argmin(a[:n] == b[:n]))
    n -= head
    same = a[len(a) - n :][::-1] == b[len(b) - n :][::-1]
    tail = n if same.all() else int(np.argmin(same))
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    shared = head + tail
    if len(a) and len(b):
        order = np.argsort(b, kind="stable")
        at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
        hits = order[at][b[order[at]] == a]
        if shared + len(hits) < needed:
            return 0.0
        once = len(np.unique(a)) == len(a) and len(np.unique(b)) == len(b)
        if once and (np.diff(hits) > 0).all():
            shared += len(hits)  # common runs occur once and in the same order: no other alignment is better
        else:
            shared += _banded(a, b, len(a) + head + tail - needed, len(b) + head + tail - needed)
    return shared / (total - shared) if shared >= needed else 0.0


def _banded(a: np.ndarray, b: np.ndarray, below: int, above: int) -> int:
    """The most matches of an alignment that leaves at most ``below`` runs of a and ``above`` of b unmatched."""
    width = below + above + 1
    padded = np.concatenate((np.zeros(below, np.uint64), b, np.zeros(above + len(a) + 1, np.uint64)))
    valid = np.zeros(len(padded), bool)
    valid[below : below + len(b)] = True
    row = np.zeros(width + 1, np.int64)  # cell k of row i: a up to i, b up to i - below + k
    for i, run in enumerate(a):
        match = (padded[i : i + width] == run) & valid[i : i + width]
        row[:-1] = np.maximum.accumulate(np.maximum(row[:-1] + match, row[1:]))
    return int(row.max())


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose documents reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[r[i:j] for _, _, r, first in _runs(batch.column(c)) for i, j in zip(first, first[1:])] for c in ("text_a", "text_b")]
            keep = pa.array([aligned_similarity(a, b, least) >= least for a, b in zip(*runs)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    # Written first, so that Spark sees its size: few ids go to the texts, which then need not all be shuffled.
    named = write_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "named-documents")
    texts = docs.select("doc_id", "text").join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    with_a = pairs.join(texts.toDF("a", "text_a"), "a")
    return with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _counter(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _how_common(docs: DataFrame) -> np.ndarray:
    """For each counter, how many runs of the collection fall in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, runs, _ in _runs(batch.column("text")):
                total += np.bincount(_counter(runs), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["counter", "n"])

    counted = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << _COUNTER_BITS, np.int64)
    out[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    return out


def rarest_runs(docs: DataFrame, least: float) -> DataFrame:
    """doc_id, n (how many runs it has) and its rarest labelled runs, rarest first.

    There are so many that two documents without a common one can't reach ``least``: one of them would
    have too few runs left.
    """
    common = docs.sparkSession.sparkContext.broadcast(_how_common(docs))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, runs, first in _runs(batch.column("text")):
                sizes = np.diff(first)
                doc = np.repeat(np.arange(b - a), sizes)
                labelled = _labelled(runs, doc)
                order = np.lexsort((labelled, common.value[_counter(runs)], doc))
                n = np.minimum(sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1, sizes)
                rarest = labelled[order][np.arange(len(runs)) - first[doc] < n[doc]]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()), pa.array(rarest.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(sizes, pa.int32()), lists], ["doc_id", "n", "runs"])

    return docs.select("doc_id", "text").mapInArrow(pick, "doc_id long, n int, runs array<long>")


def _open_pairs(docs: DataFrame, grouped: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) from different groups that share enough rare runs to reach ``least``.

    ``grouped``: doc_id and group of the documents to look at.
    """
    rarest = rarest_runs(docs, least).join(grouped, "doc_id").select("doc_id", "group", "n", F.posexplode("runs").alias("at", "run"))
    # Both bounds in one pass over the runs, which are by far the largest table here.
    groups = Window.partitionBy("run")
    members = rarest.withColumns({"low": F.min("group").over(groups), "high": F.max("group").over(groups)}).where("low < high")
    members = write_table(members.drop("low", "high"), "open-members")
    # The shorter document of a pair needs fewer of its runs; equal ones go by doc_id.
    shorter = members.where(F.col("at") <= F.col("n") - F.ceil(2 * least / (1 + least) * F.col("n") - 1e-9)).withColumn("size", _size_class("n"))
    # What is left of a document after a run bounds how long a shorter partner can be that it first shares this run with.
    longest = F.least(F.floor((1 + least) / least * (F.col("n") - F.col("at")) + 1e-6).cast("int") - F.col("n"), F.col("n"))
    fewest = F.ceil(least * F.col("n") - 1e-6).cast("int")
    partners = members.withColumn("longest", longest).where(F.col("longest") >= fewest)
    partners = partners.withColumn("size", F.explode(F.sequence(_size_class(fewest), _size_class("longest"))))
    # Groups are paired first, so members of one large group never meet each other.
    mine = shorter.groupBy("run", "size", "group").agg(F.min("n").alias("shortest"))
    theirs = partners.groupBy("run", "size", F.col("group").alias("group_b")).agg(F.max("longest").alias("longest"))
    meeting = mine.join(theirs, ["run", "size"]).where("group != group_b and shortest <= longest").drop("shortest")
    other = members.toDF(*(c if c == "run" else f"{c}_b" for c in members.columns))
    needed = F.ceil(least / (1 + least) * (F.col("n") + F.col("n_b")) - 1e-9)
    fits = (F.col("at") <= F.col("n") - needed) & (F.col("at_b") <= F.col("n_b") - needed)
    in_order = F.struct("n", "doc_id") < F.struct(F.col("n_b").alias("n"), F.col("doc_id_b").alias("doc_id"))
    near = shorter.join(write_table(meeting, "meeting-groups"), ["run", "size", "group"]).where("n <= longest")
    pairs = near.join(other, ["run", "group_b"]).where(fits & in_order)
    return pairs.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


def _size_class(n: Column | str) -> Column:
    """Numbers of runs that differ by about five percent at most share a class."""
    return F.floor(F.log(n) / math.log(1.05)).cast("int")


def _ordered(pairs: DataFrame, one: str, two: str) -> DataFrame:
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) that are not in one group yet."""
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))
    found = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return found.where("group_a is null or group_b is null or group_a != group_b").select("a", "b")


def near_duplicate_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents that share at least ``least`` of their five-word runs in the same order.

    Returns one row per input row: doc_id, group_id (the group's smallest doc_id), group_size and
    kept (true for the document group_id). Groups are connected: two members may be less alike than
    ``least`` if others lie between them. No pair that reaches ``least`` is split. Case and white space don't matter. A text of fewer than five
    words only matches the same words; texts without words, null ones included, are one group. Rows
    must have a doc_id; those without are left out. Rows that repeat a doc_id are one document.
    """
    sketched = write_table(sketch_documents(docs.where("doc_id is not null")), "sketches")
    same = sketched.groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    # Documents with the same words go on as one.
    keys = sketched.join(same.withColumnRenamed("first_id", "doc_id"), ["whole", "doc_id"], "left_semi").select(
        "doc_id", F.explode("sketches").alias("key")
    )
    keys = write_table(keys.distinct(), "sketch-keys")
    # Written first, so that Spark can split the join at a key that very many documents have.
    shared = write_table(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    members = write_table(keys.join(shared, "key"), "sketch-members")
    # The document that meets most others is likely to lie in the middle of its group.
    degree = members.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    ranked = members.join(degree, "doc_id").select("key", "doc_id", F.struct("degree", -F.col("doc_id")).alias("rank"))
    # It misses links between two others, so each key also draws one: alike documents share many keys.
    best, drawn = F.max("rank"), F.min_by("rank", F.xxhash64("key", "doc_id"))
    leaders = ranked.groupBy("key").agg(F.array(best, drawn).alias("leaders"))
    leaders = write_table(leaders.select("key", F.explode("leaders").alias("leader")), "leaders")
    met = members.join(leaders, "key").select("doc_id", "leader").where(F.col("doc_id") != -F.col("leader.col2")).distinct()
    met = write_table(met.select("doc_id", "leader.degree", (-F.col("leader.col2")).alias("leader")), "leaders-met")
    # One comparison for each document joins most of a group; the others are needed only where that fails.
    first = met.groupBy("doc_id").agg(F.max_by("leader", F.struct("degree", -F.col("leader"))).alias("leader"))
    first = write_table(_ordered(first, "doc_id", "leader").distinct(), "first-pairs")
    copies = sketched.join(same, "whole").where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(_verified(first, docs, least).union(copies))
    pairs = write_table(_ordered(met, "doc_id", "leader").distinct(), "compared-pairs")
    rest = write_table(_apart(pairs.join(first, ["a", "b"], "left_anti"), groups), "other-pairs")
    groups = connected_components(groups.toDF("a", "b").union(_verified(rest, docs, least)))
    grouped = same.join(groups, F.col("first_id") == F.col("node"), "left").select(F.col("first_id").alias("doc_id"), F.coalesce("component", "first_id").alias("group"))
    grouped = write_table(grouped, "groups")
    missed = write_table(_open_pairs(docs.where("doc_id is not null"), grouped, least).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    alike = _verified(missed, docs, least)
    groups = connected_components(groups.toDF("a", "b").union(alike))
    labelled = sketched.select("doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id")
    )
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, F.col("group_id") == F.col("component"), "left").select(
        "doc_id", "group_id", F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), (F.col("doc_id") == F.col("group_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns, whatever these are called; rows without a doc_id stay."""
    name = f"dropped_{uuid.uuid4().hex}"
    dropped = near_duplicate_groups(docs, least).where("not kept").select(F.col("doc_id").alias(name))
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")
