"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A text's code length under a
language adds up, byte by byte, what the longest known context predicts; a byte that a context has
never seen costs an escape to the next shorter one. The language with the shortest code wins. The
statistics are counted once and stay frozen while scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.text import slices, text_bytes

ORDER = 3
UNDETERMINED = "und"

#: Code lengths worked out beforehand, over all languages. Those of rarer byte runs are worked out when met.
READY_LENGTHS = 8_000_000

#: Texts of each language that a model learns from.
MOST_TEXTS = 20_000

_LEAD_IN = " " * ORDER
_SLOT_BITS = 21


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the three before it as one number, in lower case, and each text's first one."""
    raw, offsets = text_bytes(pc.binary_join_element_wise(_LEAD_IN, pc.utf8_lower(pc.fill_null(texts, "")), ""))
    codes = np.zeros(len(raw), np.uint32)
    for back in range(ORDER + 1):
        codes[ORDER:] |= raw[ORDER - back : len(raw) - back].astype(np.uint32) << np.uint32(8 * back)
    keep = np.ones(len(raw), bool)
    for k in range(ORDER):
        keep[offsets[:-1] + k] = False
    return codes[keep], offsets - ORDER * np.arange(len(offsets))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b in slices(text_bytes(batch.column("text"))[1]):
        yield batch.slice(a, b - a)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language has each run of four bytes: lang, gram, n. Rows without text or lang are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[np.ndarray]] = {}
        for part in (p for batch in batches for p in _parts(batch)):
            for lang in pc.unique(part.column("lang")).to_pylist():
                codes, _ = _grams(part.column("text").filter(pc.equal(part.column("lang"), lang)))
                found, n = np.unique(codes, return_counts=True)
                if lang in totals:
                    known, before = totals[lang]
                    found, back = np.unique(np.concatenate((known, found)), return_inverse=True)
                    n = np.bincount(back, np.concatenate((before, n))).astype(np.int64)
                totals[lang] = [found, n]
        for lang, (found, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.where("text is not null and lang is not null").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """The frozen statistics of all languages, with the code lengths of the most frequent byte runs."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = sorted(set(langs.tolist()))
        self.levels = []
        for lang in self.languages:
            codes, n = grams[langs == lang].astype(np.uint32), counts[langs == lang].astype(float)
            self.levels.append([self._level(codes & np.uint32((1 << 8 * (k + 1)) - 1), n) for k in range(ORDER, -1, -1)])
        known, at = np.unique(grams.astype(np.uint32), return_inverse=True)
        order = np.argsort(np.bincount(at, counts), kind="stable")
        self.grams = known[order[-max(1, READY_LENGTHS // len(self.languages)) :]]
        self.lengths = self._code_lengths(self.grams)
        # For quick lookup: one run for each slot, the most frequent; others are searched for.
        order = np.arange(len(self.grams))
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self._slot(self.grams[order])] = order

    @staticmethod
    def _level(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known runs with their cost in bits, and known contexts with the cost of an escape."""
        runs, at = np.unique(codes, return_inverse=True)
        seen = np.bincount(at, n)
        contexts, of = np.unique(runs >> np.uint32(8), return_inverse=True)
        total, kinds = np.bincount(of, seen), np.bincount(of)
        return runs, np.log2((total + kinds)[of] / seen), contexts, np.log2((total + kinds) / kinds)

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)

    def _code_lengths(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.languages), len(codes)))
        for bits, levels in zip(out, self.levels):
            open_ = np.ones(len(codes), bool)
            for k, (runs, cost, contexts, escape) in zip(range(ORDER, -1, -1), levels):
                short = codes & np.uint32((1 << 8 * (k + 1)) - 1)
                at = np.minimum(np.searchsorted(runs, short), len(runs) - 1)
                hit = open_ & (runs[at] == short)
                bits[hit] += cost[at[hit]]
                open_ &= ~hit
                at = np.minimum(np.searchsorted(contexts, short >> np.uint32(8)), len(contexts) - 1)
                known = open_ & (contexts[at] == short >> np.uint32(8))
                bits[known] += escape[at[known]]
            bits[open_] += 8
        return out.astype(np.float32)

    def text_lengths(self, texts: pa.Array) -> np.ndarray:
        """The code length in bits of each text under each language."""
        codes, first = _grams(texts)
        at = self.slots[self._slot(codes)]
        missed = np.flatnonzero(self.grams[at] != codes)
        new, back = np.unique(codes[missed], return_inverse=True)
        costs = self._code_lengths(new)
        out = np.zeros((len(first) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(first))
        for k, known in enumerate(self.lengths):
            bits = known[at]
            bits[missed] = costs[k][back]
            if len(filled):
                out[filled, k] = np.add.reduceat(bits, first[filled], dtype=np.float64)
        return out


def fit_languages(docs: DataFrame, most: int = MOST_TEXTS) -> ContextTrees | None:
    """Learn every language that labels a text, with all its counts; None if there is no such text.

    About ``most`` texts of each language are drawn, so a model doesn't grow with the collection, and a
    language with few texts keeps all of them.
    """
    labelled = docs.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # a row for each language
    chosen = labelled.sampleBy("lang", {lang: min(1.0, most / n) for lang, n in sizes.items()}, seed=0)
    found = count_grams(chosen).toPandas()
    if found.empty:
        return None
    return ContextTrees(found["lang"].to_numpy(), found["gram"].to_numpy(), found["n"].to_numpy())


def _predict(trees: ContextTrees | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and probability of each text."""
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if trees and lettered.any():
        bits = trees.text_lengths(texts)
        best = bits.argmin(1)
        odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        names[lettered] = np.array(trees.languages, object)[best[lettered]]
        scores[lettered] = 1 / odds[lettered]
    return names, scores


def identify_languages(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score for every row.

    ``score`` is the probability of the prediction if all languages are equally likely beforehand.
    A null text, a text without a letter, and any text without a model get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in _parts(batch)):
            names, scores = _predict(shared.value, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def drop_wrong_language(docs: DataFrame, model: ContextTrees | None, sure: float = 0.999) -> DataFrame:
    """The rows of ``docs`` whose text is in the language of their label, with all their columns.

    A row goes if its text is null or has no letter, or if another learned language than its ``lang`` has
    a probability of at least ``sure``. Rows without a label, or with one that no text taught, only need a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in _parts(batch)):
            names, scores = _predict(shared.value, part.column("text"))
            labels = part.column("lang").to_numpy(zero_copy_only=False)
            learned = np.isin(labels.astype(str), shared.value.languages if shared.value else [])
            yield part.filter(pa.array((names != UNDETERMINED) & ~(learned & (names != labels) & (scores >= sure))))

    return docs.mapInArrow(keep, docs.schema)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """The part that a document falls in when documents are dealt by the CRC-32 of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
