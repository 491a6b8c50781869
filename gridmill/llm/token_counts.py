"""Exact token counts without a shuffle of words.

Tokenizers split a text into pieces and encode each on its own, so a text's count is the sum of its
pieces' lengths. Most pieces are among the frequent ones, whose lengths every task gets in one small
table. A worker encodes any other piece once and remembers its length.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridmill.llm.encoders import load_encoder

#: Pieces that a worker remembers beside the frequent ones, and the longest of them in characters.
REMEMBERED, LONGEST = 500_000, 64

#: Tasks that count the pieces of the sample.
SAMPLE_TASKS = 4


class PieceLengths(dict):
    """Tokens per piece: the frequent ones, then those met so far, else by encoding."""

    def __init__(self, frequent: dict[str, int], tokenizer: str):
        super().__init__(frequent)
        self.tokenizer, self.met = tokenizer, {}

    def __missing__(self, piece: str) -> int:
        n = self.met.get(piece)
        if n is None:
            n = len(load_encoder(self.tokenizer).ids(piece))
            if len(self.met) >= REMEMBERED:
                self.met.clear()
            if len(piece) <= LONGEST:
                self.met[piece] = n
        return n


#: The lengths that this worker knows, by the name of the table they started from; the last one only.
_KNOWN: dict[str, PieceLengths] = {}


def frequent_pieces(docs: DataFrame, tokenizer: str, most: int, sample: int) -> dict[str, int]:
    """Tokens of the ``most`` most frequent pieces among about ``sample`` documents."""
    total = docs.count()
    some = docs.select("text").sample(min(1.0, sample / total), seed=0) if total else docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = load_encoder(tokenizer), Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(encoder.pieces(text.as_py() or "") or ())
        best = [(piece, n) for piece, n in seen.most_common(most) if len(piece) <= LONGEST]
        pieces, counts = zip(*best) if best else ((), ())
        lengths = [len(encoder.ids(piece)) for piece in pieces]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())], ["piece", "length", "n"])

    found, lengths = Counter(), {}
    # At most ``most`` rows from each of a few tasks.
    for row in some.repartition(SAMPLE_TASKS).mapInArrow(count, "piece string, length long, n long").toArrow().to_pylist():
        found[row["piece"]] += row["n"]
        lengths[row["piece"]] = row["length"]
    return {piece: lengths[piece] for piece, _ in found.most_common(most)}


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = 100_000, sample: int = 20_000) -> DataFrame:
    """The length of every whole text in bytes and in tokens of the tokenizer file at ``tokenizer``.

    Returns one row per input row: doc_id, n_bytes and n_tokens, without begin, end or padding tokens.
    Strings of special tokens inside a text count as the tokenizer's library takes them by default.
    Null text counts as empty and has no tokens; other columns are ignored; an empty table gives an
    empty result. Every text is counted in full, however long.

    ``frequent`` and ``sample`` bound the table of frequent pieces and the documents it is drawn from.
    They change how fast texts are counted, never the counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer, frequent, sample))
    name = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        if name not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[name] = PieceLengths(shared.value, tokenizer)
        length = _KNOWN[name].__getitem__
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                pieces = encoder.pieces(text)
                totals.append(sum(map(length, pieces)) if pieces is not None else len(encoder.ids(text)))
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
