"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q has the same words at its start and q words further on. Such a pair of places is a
maximal pair: neither the words before nor those after its common part are equal. In a suffix array the
places that share a part of some length form an interval; intervals nest as a tree. Going up from the
leaves, each interval joins the places of its children, kept by the word on their left, and emits the
pairs whose words on both sides differ. A pair whose common part is long enough for its distance is a
run, from its first place to the end of the second part, so nothing has to be extended afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridmill.llm.text import mix, shingles, slices, text_bytes, word_hashes

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence in order, and how many words each shares with the next one.

    The last word must occur nowhere else. Every round sorts the suffixes that are still equal by twice as many words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, width = [rank], 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        group, then = rank[tied], rank[tied + width]
        by = np.argsort(group * n + then, kind="stable")
        tied, group, then = tied[by], group[by], then[by]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        new = first | np.concatenate(([True], then[1:] != then[:-1]))
        at = group + np.arange(len(tied)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        order[at] = tied
        rank = rank.copy()
        rank[tied] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        tied = tied[~(new & np.append(new[1:], True))]
        levels.append(rank)
        width *= 2
    shared = np.zeros(max(0, n - 1), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        shared += (levels[k][order[:-1] + shared] == levels[k][order[1:] + shared]).astype(np.int64) << k
    return order, shared


class _Places:
    """The places below one node of the interval tree, in order, and by the word on their left."""

    __slots__ = ("every", "by_left")

    def __init__(self, place: int, left: int):
        self.every, self.by_left = [place], {left: [place]}

    def near(self, place: int, left: int, reach: int) -> list[int]:
        """Places at most ``reach`` away with another word on their left."""
        a, b = bisect_left(self.every, place - reach), bisect_right(self.every, place + reach)
        if a == b:
            return []
        if b - a <= len(self.by_left):
            same = self.by_left.get(left, ())
            return [p for p in self.every[a:b] if (i := bisect_left(same, p)) == len(same) or same[i] != p]
        return [p for other, places in self.by_left.items() if other != left for p in places[bisect_left(places, place - reach) : bisect_right(places, place + reach)]]


def _join(a: _Places, b: _Places, shared: int, repeats: int, pairs: list[tuple[int, int, int]]) -> _Places:
    """Both nodes' places as one, with all pairs between them that form runs."""
    if len(a.every) < len(b.every):
        a, b = b, a
    reach = shared // (repeats - 1)
    for left, places in b.by_left.items():
        for place in places:
            pairs += [(min(place, p), abs(place - p), shared) for p in a.near(place, left, reach)]
    for left, places in b.by_left.items():
        same = a.by_left.setdefault(left, [])
        for place in places:
            insort(same, place)
            insort(a.every, place)
    return a


def maximal_pairs(places: list[int], shared: list[int], left: list[int], repeats: int) -> list[tuple[int, int, int]]:
    """First place, distance and common length of the maximal pairs among neighbouring suffixes whose
    common part is at least ``repeats - 1`` times their distance."""
    pairs: list[tuple[int, int, int]] = []
    open_nodes: list[tuple[int, _Places]] = []
    node = _Places(places[0], left[0])
    for place, before, common in zip(places[1:], left[1:], shared):
        while open_nodes and open_nodes[-1][0] > common:
            length, other = open_nodes.pop()
            node = _join(other, node, length, repeats, pairs)
        if open_nodes and open_nodes[-1][0] == common:
            node = _join(open_nodes.pop()[1], node, common, repeats, pairs)
        open_nodes.append((common, node))
        node = _Places(place, before)
    while open_nodes:
        length, other = open_nodes.pop()
        node = _join(other, node, length, repeats, pairs)
    return pairs


def _least_common(least: int, repeats: int) -> int:
    """The shortest common part that the two places of any run have."""
    return max(1, min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1)))


def find_runs(words: np.ndarray, first: np.ndarray, least: int, repeats: int) -> dict[int, dict[tuple[int, int], int]]:
    """For each text with runs, its runs as (start, length) with their period.

    ``words``: hashes of the words of all texts; ``first``: each text's first word, one more entry than texts.
    """
    width, sizes = _least_common(least, repeats), np.diff(first)
    # Without a repeated stretch of that many words a text has no run.
    parts, at = shingles(words, first, width)
    parts = parts ^ mix(np.repeat(np.arange(len(sizes), dtype=np.uint64), np.diff(at)) + np.uint64(1))
    by = np.argsort(parts, kind="stable")
    twice = by[1:][parts[by][1:] == parts[by][:-1]]
    texts = np.unique(np.searchsorted(at, twice, "right") - 1)
    if not len(texts):
        return {}
    # These texts' words as one sequence, each text closed by a mark of its own.
    starts = np.concatenate(([0], np.cumsum(sizes[texts] + 1)))
    marks = starts[1:] - 1
    ids = np.zeros(starts[-1], np.int64)
    inside = np.ones(len(ids), bool)
    inside[marks] = False
    picked = np.repeat(first[texts] - starts[:-1], sizes[texts]) + np.flatnonzero(inside)
    ids[inside] = np.unique(words[picked], return_inverse=True)[1] + len(texts)
    ids[marks] = np.arange(len(texts))
    order, shared = suffix_order(ids)

    # Neighbouring suffixes with enough words in common form clusters; no run's two places are in different ones.
    joined = np.concatenate(([False], shared >= width, [False]))
    opens, ends = np.flatnonzero(~joined[:-1] & joined[1:]), np.flatnonzero(joined[:-1] & ~joined[1:]) + 1
    if not len(opens):
        return {}
    left = np.where(order > 0, ids[order - 1], -1)
    runs: dict[int, dict[tuple[int, int], int]] = {}
    for a, b in _worth_joining(order, shared, left, opens, ends, repeats):
        for start, period, common in maximal_pairs(order[a:b].tolist(), shared[a : b - 1].tolist(), left[a:b].tolist(), repeats):
            if common + period >= least:
                text = int(np.searchsorted(starts, start, "right")) - 1
                found = runs.setdefault(int(texts[text]), {})
                key = start - int(starts[text]), common + period
                found[key] = min(period, found.get(key, period))  # multiples of a period give the same stretch
    return runs


def _worth_joining(order: np.ndarray, shared: np.ndarray, left: np.ndarray, opens: np.ndarray, ends: np.ndarray, repeats: int) -> Iterator[tuple[int, int]]:
    """The clusters with more than one word on the left and two places close enough for their common part."""
    sizes = ends - opens
    cluster = np.repeat(np.arange(len(opens)), sizes)
    at = np.arange(len(cluster)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(opens, sizes)
    bounds = np.cumsum(sizes) - sizes
    mixed = np.minimum.reduceat(left[at], bounds) != np.maximum.reduceat(left[at], bounds)
    places = order[at][np.lexsort((order[at], cluster))]
    gaps = np.append(np.diff(places), 0)
    gaps[np.append(bounds[1:], len(gaps)) - 1] = np.iinfo(np.int64).max // repeats
    common = np.append(shared, 0)[at]
    common[np.append(bounds[1:], len(common)) - 1] = 0
    close = np.minimum.reduceat(gaps, bounds) * (repeats - 1) <= np.maximum.reduceat(common, bounds)
    for i in np.flatnonzero(mixed & close):
        yield int(opens[i]), int(ends[i])


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Find the periodic runs of every text and remove their repeats.

    Words stand between ASCII white space. A run is a stretch of words with smallest period q that has
    at least ``least`` words and ``repeats`` times q words, and that no neighbouring word extends. Returns one
    row per input row: doc_id, runs (start, length and period in words, by start, then period) and collapsed:
    the text's words joined by single spaces, without those that a run holds after its first q words.

    Null and empty texts have no runs and an empty ``collapsed``. Whole texts are searched, however long.
    Other columns are ignored; rows that repeat a doc_id are treated one by one; an empty table gives an
    empty result.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                part = raw[offsets[a] : offsets[b]]
                words, first = word_hashes(part, offsets[a : b + 1] - offsets[a])
                found = find_runs(words, first, least, repeats)
                texts, listed, counts = [], [], []
                for i in range(b - a):
                    kept = raw[offsets[a + i] : offsets[a + i + 1]].tobytes().split()
                    runs = sorted((start, period, length) for (start, length), period in found.get(i, {}).items())
                    if runs:
                        stays = np.ones(len(kept), bool)
                        for start, period, length in runs:
                            stays[start + period : start + length] = False
                        kept = [word for word, stay in zip(kept, stays) if stay]
                    texts.append(b" ".join(kept))
                    listed += runs
                    counts.append(len(runs))
                start, period, length = np.array(listed, np.int64).reshape(-1, 3).T
                structs = pa.StructArray.from_arrays([pa.array(v) for v in (start, length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), structs)
                columns = [batch.column("doc_id").slice(a, b - a), lists, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")
