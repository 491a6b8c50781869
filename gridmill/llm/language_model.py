"""An interpolated modified Kneser-Ney model of word pairs, counted and applied over all documents.

The model grows with the collection, so no task holds all of it. Words and pairs belong to owners by
their hash. An owner keeps its share as sorted hash arrays in a file that it maps into memory, and
answers what each part of the collection asks: how often a word or pair occurs, how many different
words stand before it and after it. A part then scores its own documents. Pairs that start with a very
frequent word are dealt over several owners.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.exchange import MESSAGE, deal, from_planes, number, pack, planes, to_table, unpack
from gridmill.llm.text import fold_case, mix, slices, text_bytes, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
#: Weight that the base model adds to every count.
BASE_WEIGHT = 0.1


def _all_owners(owners: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Every owner with its range in the sorted ``owners``, also an empty one: all get and give totals."""
    edges = np.searchsorted(owners, np.arange(parts + 1))
    return ((o, slice(int(edges[o]), int(edges[o + 1]))) for o in range(parts))


class SortedTable:
    """Counts under sorted 64-bit hashes, in a file that is mapped into memory for lookups."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        found, self.lead, at = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.bincount(at, counts, len(found)).astype(np.int64)
        with tempfile.TemporaryFile() as file:  # the mapping outlives the name and the handle
            file.write(found.tobytes() + sums.tobytes())
            file.flush()
            n = len(found)
            self.keys = np.memmap(file, np.uint64, "r", 0, (n,)) if n else found
            self.counts = np.memmap(file, np.int64, "r", 8 * n, (n,)) if n else sums

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The places of keys that are all there."""
        return np.searchsorted(self.keys, keys)


class _Part:
    """A part's documents as tokens: every word in lower case, and one end for each document."""

    def __init__(self, table: pa.Table, parts: int):
        self.parts, self.source = parts, number(table.column("part"))
        self.ids, self.learn = table.column("doc_id"), table.column("learn").to_numpy().astype(bool)
        raw, offsets = text_bytes(table.column("text"))
        found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in slices(offsets):
            words, first = word_hashes(fold_case(raw[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a])
            found.append(np.insert(words, first[1:], END))
            sizes.append(np.diff(first) + 1)
        self.size = np.concatenate(sizes)
        self.first = np.cumsum(self.size) - self.size
        self.words, self.of = np.unique(np.concatenate(found), return_inverse=True)
        self.taught = np.repeat(self.learn, self.size)
        self.owner = (self.words % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(self.owner, kind="stable")

    def ask_words(self) -> pa.Table:
        counts = np.bincount(self.of[self.taught], minlength=len(self.words))[self.order]
        words = self.words[self.order]
        return to_table([(o, self.source, pack(planes(words[s] >> np.uint64(16), 6), planes(counts[s], 8))) for o, s in _all_owners(self.owner[self.order], self.parts)])

    def read_words(self, answers: dict[int, bytes]) -> None:
        """Take in each word's number and count, and the totals; then form the pairs."""
        self.name, self.count = np.zeros(len(self.words), np.int64), np.zeros(len(self.words))
        self.total = self.kinds = 0.0
        for o, s in _all_owners(self.owner[self.order], self.parts):
            rank, count, totals = unpack(answers[o])
            self.name[self.order[s]] = from_planes(rank).astype(np.int64) * self.parts + o
            self.count[self.order[s]] = from_planes(count)
            self.total, self.kinds = self.total + totals[0], self.kinds + totals[1]
        before = np.roll(self.of, 1)
        before[self.first] = np.searchsorted(self.words, END)
        pair = pair_keys(self.name[before], self.name[self.of])
        _, lead, self.pair_of = np.unique(pair, return_index=True, return_inverse=True)
        self.left, self.right = before[lead], self.of[lead]
        hot = self.count[self.left] * 4 * self.parts > self.total
        name = self.name[self.left].astype(np.uint64)
        self.pair_owner = (mix(np.where(hot, pair[lead], name + np.uint64(1))) % np.uint64(self.parts)).astype(np.int64)
        self.pair_order = np.lexsort((name, self.pair_owner))

    def ask_pairs(self) -> pa.Table:
        counts = np.bincount(self.pair_of[self.taught], minlength=len(self.left))[self.pair_order]
        left, right = (self.name[x[self.pair_order]] for x in (self.left, self.right))
        owners = _all_owners(self.pair_owner[self.pair_order], self.parts)
        return to_table([(o, self.source, pack(planes(np.diff(left[s], prepend=0), 8), planes(right[s], 8), planes(counts[s], 8))) for o, s in owners])

    def scores(self, pairs: dict[int, bytes], contexts: dict[int, bytes]) -> pa.Table:
        count = np.zeros(len(self.left))
        for o, s in _all_owners(self.pair_owner[self.pair_order], self.parts):
            count[self.pair_order[s]] = from_planes(unpack(pairs[o])[0])
        stats, words_by_count, pairs_by_count = np.zeros((5, len(self.words))), np.zeros(6), np.zeros(4)
        for o, s in _all_owners(self.owner[self.order], self.parts):
            *found, own, pairs_by_count = unpack(contexts[o])
            stats[:, self.order[s]] = [from_planes(f) for f in found]
            words_by_count += own
        before, after, *rare = stats
        # A word's own probability: how many words it follows, and a share of the discounts for all words alike.
        cut, (*_, many, links) = discounts(words_by_count[:4]), words_by_count
        spare = cut[1:] @ [*words_by_count[:2], many] if links else 1.0
        alone = (before - cut[np.minimum(before, 3).astype(int)] + spare / (self.kinds + 1)) / max(links, 1)
        # After another word: how often it does follow it; the discounts go to its own probability.
        cut = discounts(pairs_by_count)
        seen = np.maximum(after[self.left], 1)
        follows = (count - cut[np.minimum(count, 3).astype(int)] + (cut[1:] @ np.array(rare))[self.left] * alone[self.right]) / seen
        score = np.log10(np.where(after[self.left] > 0, follows, alone[self.right]))
        base = np.log10((self.count + BASE_WEIGHT) / (self.total + BASE_WEIGHT * (self.kinds + 1)))
        per_text = lambda values: pa.array(np.add.reduceat(values, self.first))
        columns = {
            "doc_id": self.ids,
            "learned": pa.array(self.learn),
            "n_tokens": pa.array(self.size),
            "n_known": per_text((self.count > 0)[self.of].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(self.size), int(self.total))),
            "base_score": per_text(base[self.of]),
            "score": per_text(score[self.pair_of]),
        }
        return pa.table(columns)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left.astype(np.uint64)) + right.astype(np.uint64))


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more.

    ``n``: how many things occur once, twice, three and four times. Where one of these numbers is 0,
    as in tiny collections, half of a count of 1 and up to one of larger ones is taken.
    """
    if not all(n):
        return np.array([0, 0.5, 0.75, 1.0])
    share = n[0] / (n[0] + 2 * n[1])
    cut = [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(c, 0.01 * k), 0.99 * k) for k, c in enumerate(cut, 1))])


def _owned_words(bodies: list[list[np.ndarray]]) -> tuple[SortedTable, np.ndarray]:
    """An owner's words with their training counts, and each word's rank from the most frequent down."""
    keys = np.concatenate([from_planes(b[0]) for b in bodies])
    words = SortedTable(keys, np.concatenate([from_planes(b[1]) for b in bodies]))
    rank = np.empty(len(words.keys), np.int64)
    rank[np.lexsort((words.keys, -words.counts))] = np.arange(len(rank))
    return words, rank


def _answer_words(table: pa.Table) -> pa.Table:
    bodies = [unpack(b) for b in table.column("body")]
    words, rank = _owned_words(bodies)
    totals = np.array([words.counts.sum(), (words.counts > 0).sum()], float)
    rows = []
    for source, (asked, _) in zip(table.column("source"), bodies):
        at = words.find(from_planes(asked))
        rows.append((source.as_py(), number(table.column("target")), pack(planes(rank[at], 8), planes(words.counts[at], 8), totals)))
    return to_table(rows)


def _owned_pairs(table: pa.Table) -> tuple[SortedTable, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    bodies = [[from_planes(x) for x in unpack(b)] for b in table.column("body")]
    left = np.concatenate([np.cumsum(b[0]) for b in bodies])  # sent as differences
    right, counts = (np.concatenate([b[k] for b in bodies]) for k in (1, 2))
    keys = pair_keys(left, right)
    return SortedTable(keys, counts), keys, left, right, [len(b[0]) for b in bodies]


def _answer_pairs(table: pa.Table) -> pa.Table:
    pairs, keys, _, _, sizes = _owned_pairs(table)
    rows, at = [], 0
    for source, n in zip(table.column("source"), sizes):
        found = pairs.counts[pairs.find(keys[at : at + n])]
        rows.append((source.as_py(), number(table.column("target")), pack(planes(found, 8))))
        at += n
    return to_table(rows)


def _count_neighbours(table: pa.Table, parts: int) -> pa.Table:
    """To each word's owner: how many words it follows, and how often and by how many words it is followed."""
    pairs, _, left, right, _ = _owned_pairs(table)
    real = pairs.counts > 0
    count, left, right = pairs.counts[real], left[pairs.lead[real]], right[pairs.lead[real]]
    follows, n_before = np.unique(right, return_counts=True)
    contexts, of = np.unique(left, return_inverse=True)
    after = [np.bincount(of, w, len(contexts)) for w in (count, count == 1, count == 2, count > 2)]
    by_count = np.bincount(np.minimum(count, 5), minlength=6)[1:5].astype(float)
    name = np.concatenate([follows, contexts]).astype(np.int64)
    stats = np.zeros((5, len(name)), np.int64)
    stats[0, : len(follows)] = n_before
    stats[1:, len(follows) :] = after
    order = np.argsort(name % parts, kind="stable")
    name, stats = name[order], stats[:, order]
    source = number(table.column("target"))
    owners = _all_owners(name % parts, parts)
    return to_table([(o, source, pack(planes(name[s] // parts, 8), *(planes(x[s], 8) for x in stats), by_count)) for o, s in owners])


def _answer_neighbours(asked: pa.Table, counted: pa.Table) -> pa.Table:
    bodies = [unpack(b) for b in asked.column("body")]
    if not bodies:
        return to_table([])
    words, rank = _owned_words(bodies)
    stats, pairs_by_count = np.zeros((5, len(rank)), np.int64), np.zeros(4)
    for body in counted.column("body"):
        name, *found, by_count = unpack(body)
        name = from_planes(name).astype(np.int64)
        for total, values in zip(stats, found):
            np.add.at(total, name, from_planes(values).astype(np.int64))
        pairs_by_count += by_count
    before = stats[0]
    own = np.array([*((before == k).sum() for k in (1, 2, 3, 4)), (before > 2).sum(), before.sum()], float)
    rows = []
    for source, (keys, _) in zip(asked.column("source"), bodies):
        at = rank[words.find(from_planes(keys))]
        body = pack(*(planes(x[at], 8) for x in stats), own, pairs_by_count)
        rows.append((source.as_py(), number(asked.column("target")), body))
    return to_table(rows)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` is true.

    Tokens are words between ASCII white space with A-Z lower-cased, and one end for each text.
    Returns doc_id, learned, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability under smoothed single-token counts) and score (log10 probability
    under the model) for every row. Null text counts as empty: it has one token, its end. Where
    ``learn`` is null, the text is not learned. Without any training text, every token scores alike.
    """
    dealt, parts = deal(docs.withColumn("learn", F.coalesce(learn, F.lit(False))), "text", "learn")
    groups = dealt.groupBy("part")

    def answers(table: pa.Table, kind: int) -> dict[int, bytes]:
        return {s.as_py(): b.as_py() for s, b, k in zip(*(table.column(c) for c in ("source", "body", "kind"))) if k.as_py() == kind}

    def ask_words(table: pa.Table) -> pa.Table:
        return _Part(table, parts).ask_words()

    def ask_pairs(table: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(table, parts)
        part.read_words(answers(told, 1))
        return part.ask_pairs()

    def count_neighbours(table: pa.Table) -> pa.Table:
        return _count_neighbours(table, parts)

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(table, parts)
        part.read_words(answers(told, 1))
        return part.scores(answers(told, 2), answers(told, 3))

    asked = groups.applyInArrow(ask_words, MESSAGE).groupBy("target")
    words = asked.applyInArrow(_answer_words, MESSAGE).selectExpr("*", "1 as kind")
    sent = groups.cogroup(words.groupBy("target")).applyInArrow(ask_pairs, MESSAGE).groupBy("target")
    pairs = sent.applyInArrow(_answer_pairs, MESSAGE).selectExpr("*", "2 as kind")
    counted = sent.applyInArrow(count_neighbours, MESSAGE)
    neighbours = asked.cogroup(counted.groupBy("target")).applyInArrow(_answer_neighbours, MESSAGE).selectExpr("*", "3 as kind")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return groups.cogroup(words.union(pairs).union(neighbours).groupBy("target")).applyInArrow(finish, schema)
