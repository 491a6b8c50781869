"""Find training documents that contain a passage of a benchmark, also an edited or paraphrased one.

The seeds of a test item are its runs of three words. A rare seed, one that few items have, joins the place
in a document where it occurs with these items. A seed that many items have, such as the stem of a question,
says little: it joins only the items whose rarer words stand around that place in the number that any
sufficient alignment needs, so no copy is lost and a common stem costs little. Where enough of an
item's words stand around a joined place, Smith-Waterman alignment compares both. The benchmark is small and
travels to the tasks; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridmill.llm.text import fold_case, shingles, slices, text_bytes, word_hashes

SEED_WORDS = 3

#: A seed that more items have is common: the words around it choose among them.
RARE_SEED_ITEMS = 16

#: Benchmark text that may travel to every task.
MOST_BENCHMARK_BYTES = 64 << 20

#: An alignment that scores as much as this many equal words counts, however long the item is.
LONG_MATCH = 25

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    raw, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        words, first = word_hashes(fold_case(raw[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a])
        yield a, words, first


def align(item: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The best local alignment score of ``item`` with each row of ``places``, per word of the item.

    1 for an exact copy. A gap in the item or the document costs as much as a wrong word.
    """
    n, width = places.shape
    steps = np.arange(width + 1) * -GAP
    above, best = np.zeros((n, width + 1)), np.zeros(n)
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(places == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        # Gaps along the row: the best earlier cell minus the distance to it.
        row = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, row.max(1))
        above = row
    return best / (len(item) * MATCH)


def most_matches(item: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many words of ``item`` occur in each row of ``places``: no alignment matches more."""
    known, counts = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(known, places), len(known) - 1)
    row, cell = np.nonzero(known[at] == places)
    present = np.zeros((len(places), len(known)), bool)
    present[row, at[row, cell]] = True
    return present @ counts


def _spread(low: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` on, ``n`` of them, in one array."""
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


class Items:
    """The words of all test items and where each run of words occurs in them.

    ``least``: alignment score from which an item counts as contained.
    """

    def __init__(self, ids: list, texts: pa.Array, least: float):
        self.ids, self.words = [], []
        for a, words, first in _words(texts):
            for k, (i, j) in enumerate(zip(first, first[1:])):
                if j > i:
                    self.ids.append(ids[a + k])
                    self.words.append(words[i:j])
        sizes = np.array([len(w) for w in self.words], np.int64)
        flat = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        runs, first = shingles(flat, np.concatenate(([0], np.cumsum(sizes))), SEED_WORDS)
        of = np.repeat(np.arange(len(sizes)), np.diff(first))
        at = np.arange(len(runs)) - np.repeat(first[:-1], np.diff(first))
        order = np.argsort(runs, kind="stable")
        self.runs, self.of, self.at = runs[order], of[order], at[order]
        # How far from a seed the text may lie that one of its items is aligned with.
        new = np.flatnonzero(np.concatenate(([True], self.runs[1:] != self.runs[:-1]))[: len(self.runs)])
        if len(new):
            longest = np.maximum.reduceat(sizes[self.of], new)
            self.reach = np.repeat(2 * longest + 8, np.diff(np.append(new, len(self.runs))))
        self._index_rare_words(flat, sizes, np.minimum(least * sizes, LONG_MATCH * MATCH))

    def _index_rare_words(self, flat: np.ndarray, sizes: np.ndarray, needed: np.ndarray) -> None:
        """Sort the rarer words of all items, and note how many of them a copy of each item has at least.

        An alignment needs ``needed`` matching words. An item's commonest words, up to half of that, are left
        out; the rest must come from the others.
        """
        of = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((of, flat[: len(of)]))
        word, of = flat[order], of[order]
        new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (of[1:] != of[:-1])))[: len(word)])
        count = np.diff(np.append(new, len(word)))
        word, of = word[new], of[new]
        _, which, n_items = np.unique(word, return_inverse=True, return_counts=True)
        order = np.lexsort((-n_items[which], of))
        total = np.cumsum(count[order])
        start = np.searchsorted(of[order], of[order])
        total -= (total - count[order])[start]  # counted within the item
        common = np.zeros(len(word), bool)
        common[order] = total <= needed[of[order]] / 2
        self.still_needed = needed - np.bincount(of[common], count[common], len(sizes))
        self.rare_words, self.rare_of, self.rare_count = word[~common], of[~common], count[~common]

    def around(self, words: np.ndarray) -> np.ndarray:
        """The items, in order, that a text with these words can contain."""
        seen = np.unique(words)
        low = np.searchsorted(self.rare_words, seen)
        found = _spread(low, np.searchsorted(self.rare_words, seen, "right") - low)
        items, which = np.unique(self.rare_of[found], return_inverse=True)
        return items[np.bincount(which, self.rare_count[found], len(items)) >= self.still_needed[items] - 1e-6]

    def matches(self, runs: np.ndarray, at: np.ndarray, doc: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``runs`` and a seed with the same words that its surroundings don't rule out.

        ``at``: where each run starts in ``words``; ``doc``: its text, which starts at ``first[doc]``.
        """
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
        rare = np.flatnonzero(high - low <= RARE_SEED_ITEMS)
        n = (high - low)[rare]
        places, seeds = [np.repeat(rare, n)], [_spread(low[rare], n)]
        common = np.flatnonzero(high - low > RARE_SEED_ITEMS)
        # Common seeds close to each other share one look at the words around them.
        block = np.flatnonzero(np.diff(doc[common]).astype(bool) | np.diff(at[common] // 64).astype(bool)) + 1
        for close in np.split(common, block) if len(common) else ():
            reach = self.reach[low[close]].max()
            start, end = max(first[doc[close[0]]], at[close[0]] - reach), min(first[doc[close[0]] + 1], at[close[-1]] + reach)
            possible = self.around(words[start:end])
            for k in close if len(possible) else ():
                of = self.of[low[k] : high[k]]
                begin = np.searchsorted(of, possible)
                seeds.append(low[k] + _spread(begin, np.searchsorted(of, possible, "right") - begin))
                places.append(np.full(len(seeds[-1]), k))
        return np.concatenate(places), np.concatenate(seeds)


def _maybe(runs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions of the runs that ``table``, one flag for each value of their low bits, lets through."""
    return np.flatnonzero(table[(runs & np.uint64(len(table) - 1)).astype(np.int64)])


def _flags(runs: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, bool)
    table[(runs & np.uint64(len(table) - 1)).astype(np.int64)] = True
    return table


def _items(benchmark: DataFrame, least: float) -> Items:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of {MOST_BENCHMARK_BYTES}")
    rows = benchmark.select("item_id", "text").where("text is not null").collect()
    return Items([r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()), least)


def _search(items: Items, texts: pa.Array, least: float) -> list[tuple[int, int, float]]:
    """Which texts contain which items: (text, item, score), both by position."""
    found: list[tuple[int, int, float]] = []
    if not len(items.runs):
        return found
    table = _flags(items.runs)
    for before, words, first in _words(texts):
        runs, start = shingles(words, first, SEED_WORDS)
        maybe = _maybe(runs, table)
        doc = np.searchsorted(start, maybe, "right") - 1
        at = maybe - start[doc] + first[doc]
        place, seed = items.matches(runs[maybe], at, doc, words, first)
        found += _aligned(items, words, first, doc[place], at[place], seed, before, least)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of a document and a test item that it contains: doc_id, item_id, score.

    ``least``: alignment score from which an item counts as contained; 1 is an exact copy. Of a long item,
    a part that scores as much as 25 equal words is enough. Case and white space don't matter. Null and
    empty texts match nothing. An item shorter than three words must occur as a document of its own. Rows
    that repeat a doc_id are searched each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_items(benchmark, least))
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _search(shared.value, batch.column("text"), least)
            doc, item, score = zip(*found) if found else ((), (), ())
            columns = [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array([shared.value.ids[i] for i in item], item_type)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score, pa.float64())], ["doc_id", "item_id", "score"])

    kinds = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(_items(benchmark, least))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[d for d, _, _ in _search(shared.value, batch.column("text"), least)]] = False
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def _aligned(items: Items, words, first, doc, at, seed, before: int, least: float) -> list[tuple[int, int, float]]:
    """Align each item with the places that its seeds point to; the best score of each document and item."""
    best: dict[tuple[int, int], float] = {}
    for i in np.unique(items.of[seed]):
        item, mine = items.words[i], items.of[seed] == i
        needed = min(least, LONG_MATCH * MATCH / len(item))
        slack = max(4, len(item) // 4)
        # Seeds that point to the same stretch of a document share one alignment.
        start = at[mine] - items.at[seed[mine]]
        stretch = np.unique(np.stack([doc[mine], start // slack], 1), axis=0)
        width = len(item) + 3 * slack
        cells = stretch[:, 1:] * slack - slack + np.arange(width)
        own = (cells >= first[stretch[:, 0], None]) & (cells < first[stretch[:, 0] + 1, None])
        places = np.where(own, words[np.clip(cells, 0, len(words) - 1)], np.uint64(0))
        likely = most_matches(item, places) / len(item) >= needed
        stretch, places = stretch[likely], places[likely]
        for lo in range(0, len(places), 4096):
            for d, score in zip(stretch[lo : lo + 4096, 0], align(item, places[lo : lo + 4096])):
                if score >= needed:
                    key = (before + int(d), int(i))
                    best[key] = max(best.get(key, 0.0), float(score))
    return [(d, i, s) for (d, i), s in best.items()]
