"""Remove passages that occur byte for byte in an earlier document.

Any two equal strings of 50 bytes have the same smallest 24-byte anchor at the same place. So each
document is cut into segments around its anchors, and only segments with an anchor that several
documents have go on. Segments with the same anchor meet in one task, lined up at the anchor. There a
Burrows-Wheeler order of all segments is built column by column: each round takes one more symbol of
every segment from an external file, sorts the segments stably by it, and updates the lengths of the
prefixes that neighbours share. Neighbours that share 50 bytes hold the same string.

Lined-up segments only need the order of their newest suffixes, so a round costs as much as there are
segments, not as much as the text read so far.
"""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridmill.llm.exchange import MESSAGE, by_owner, deal, from_planes, number, pack, planes, to_table, unpack
from gridmill.llm.text import SubstringHashes, mix, slices, text_bytes

WIDTH = 50
ANCHOR = 24
#: Most windows that share an anchor; a segment's columns; the anchor's first column.
REACH = WIDTH - ANCHOR + 1
COLUMNS = WIDTH + REACH - 1
#: From so many documents on, the segments of an anchor are dealt out by more of their content.
HOT = 2_000
#: Distances from a window's start to its anchor that are dealt out together at hot anchors.
FAMILIES = ((0, 0), (1, 1), (2, 3), (4, 6), (7, 12), (13, REACH - 1))


def _segments(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of 50-byte windows with the same anchor, as rows: text, first window, last window, anchor, anchor's hash."""
    found = [np.zeros((5, 0), np.int64)]
    for a, b in slices(offsets):
        lo, text = offsets[a], raw[offsets[a] : offsets[b]]
        if len(text) < WIDTH:
            continue
        hashes = SubstringHashes(text).windows(ANCHOR)
        least = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, REACH - 16):  # the smallest of 2, 4, 8, 16 and REACH values from each place on
            least = np.minimum(least[:-step], least[step:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edges = np.zeros(len(text) + 1, np.int64)  # a window must not reach over the end of its text
        ends = offsets[a + 1 : b + 1] - lo
        np.add.at(edges, np.maximum(offsets[a:b] - lo, ends - WIDTH + 1), 1)
        np.add.at(edges, ends, -1)
        inside = np.cumsum(edges)[: len(at)] == 0
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = (at[1:] == at[:-1]) & inside[1:] & inside[:-1]
        first, last = np.flatnonzero(inside & ~same[:-1]), np.flatnonzero(inside & ~same[1:])
        doc = np.searchsorted(offsets, first + lo, "right") - 1
        found.append(np.stack([doc, first + lo, last + lo, at[first] + lo, hashes[at[first]].view(np.int64)]))
    return np.concatenate(found, 1)


class _Part:
    """A part's documents with their segments; every step of the job derives the same ones."""

    def __init__(self, table: pa.Table, parts: int):
        self.parts = parts
        self.ids = table.column("doc_id").combine_chunks()
        order = np.argsort(self.ids.to_numpy(zero_copy_only=False), kind="stable")
        self.ids = self.ids.take(pa.array(order))
        self.doc_ids = self.ids.to_numpy(zero_copy_only=False).astype(np.int64)
        self.raw, self.offsets = text_bytes(table.column("text").combine_chunks().take(pa.array(order)))
        self.doc, self.first, self.last, self.anchor, key = _segments(self.raw, self.offsets)
        self.keys, self.of = np.unique(key.view(np.uint64), return_inverse=True)
        self.owner = (self.keys % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(self.owner, kind="stable")

    def anchors(self, source: int) -> pa.Table:
        """To each owner: its anchors, and how many documents here have each."""
        order = np.lexsort((self.doc, self.of))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.of[order]) != 0) | (np.diff(self.doc[order]) != 0)
        counts = np.minimum(np.bincount(self.of[order][new], minlength=len(self.keys)), 65_535).astype(np.uint16)
        keys, counts = self.keys[self.order] >> np.uint64(24), counts[self.order]
        return to_table([(o, source, pack(planes(keys[s], 5), counts[s])) for o, s in by_owner(self.owner[self.order])])

    def select(self, answers: dict[int, bytes]) -> None:
        """Keep the segments whose anchor several documents have, and split those of hot anchors."""
        flags = np.zeros(len(self.keys), np.uint8)
        for owner, where in by_owner(self.owner[self.order]):
            flags[self.order[where]] = unpack(answers[owner])[0]
        flag = flags[self.of]
        deal_by, parts = self.keys[self.of], [(flag == 1, 0, REACH - 1)]
        parts += [(flag == 2, near, far) for near, far in FAMILIES]
        found = []
        for chosen, near, far in parts:
            rows = np.flatnonzero(chosen)
            first = np.maximum(self.first[rows], self.anchor[rows] - far)
            last = np.minimum(self.last[rows], self.anchor[rows] - near)
            real = first <= last
            rows, family = rows[real], np.full(real.sum(), far if near or far < REACH - 1 else -1)
            found.append(np.stack([self.doc[rows], first[real], last[real], self.anchor[rows], family, deal_by[rows].view(np.int64)]))
        rows = np.concatenate(found, 1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        self.doc, self.first, self.last, self.anchor, family, to = rows
        content, to = np.zeros(len(to), np.uint64), to.view(np.uint64).copy()
        nearest = {far: near for near, far in FAMILIES}
        for a, b in slices(self.offsets):
            i, j = np.searchsorted(self.doc, [a, b])
            lo = self.offsets[a]
            hashes = SubstringHashes(self.raw[lo : self.offsets[b]])
            first, last, anchor = self.first[i:j] - lo, self.last[i:j] - lo, self.anchor[i:j] - lo
            content[i:j] = hashes.spans(first, last + WIDTH) + mix((anchor - first).astype(np.uint64))
            for far, near in nearest.items():  # what all windows of the family share decides where they go
                hot = np.flatnonzero(family[i:j] == far)
                to[i + hot] = hashes.spans(anchor[hot] - near, anchor[hot] - far + WIDTH) + np.uint64(far)
        # Equal segments travel once, for their first document.
        _, lead, self.of = np.unique(content, return_index=True, return_inverse=True)
        self.lead = lead
        self.owner = (to[lead] % np.uint64(self.parts)).astype(np.int64)
        self.order = np.argsort(self.owner, kind="stable")

    def segments(self, source: int) -> pa.Table:
        """To each owner: its segments' bytes, where their anchors are, and their first documents."""
        rows = []
        for owner, where in by_owner(self.owner[self.order]):
            lead = self.lead[self.order[where]]
            sizes = self.last[lead] - self.first[lead] + WIDTH
            ends = np.cumsum(sizes)
            text = self.raw[np.repeat(self.first[lead] - ends + sizes, sizes) + np.arange(ends[-1])]
            before = (self.anchor[lead] - self.first[lead]).astype(np.uint8)
            rows.append((owner, source, pack(text, sizes.astype(np.uint8), before, self.doc_ids[self.doc[lead]])))
        return to_table(rows)

    def result(self, answers: dict[int, bytes]) -> pa.Table:
        earlier = np.zeros(len(self.lead), np.uint32)
        for owner, where in by_owner(self.owner[self.order]):
            earlier[self.order[where]] = unpack(answers[owner])[0]
        # Windows that an earlier document has: all, if this is not the segment's first document.
        bits = np.where(self.doc_ids[self.doc] > self.doc_ids[self.doc[self.lead[self.of]]], np.uint32(2**32 - 1), earlier[self.of])
        rows = []
        for a, b in slices(self.offsets):
            i, j = np.searchsorted(self.doc, [a, b])
            lo, hi = self.offsets[a], self.offsets[b]
            starts = np.zeros(hi - lo, bool)
            for k in range(REACH):
                at = self.first[i:j] + k
                starts[at[(at <= self.last[i:j]) & (bits[i:j] >> np.uint32(k) & np.uint32(1) > 0)] - lo] = True
            covered = np.cumsum(starts, dtype=np.int32)
            covered[WIDTH:] -= covered[:-WIDTH].copy()
            for c, d in zip(self.offsets[a:b], self.offsets[a + 1 : b + 1]):
                gone = covered[c - lo : d - lo] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((d - c, int(gone.sum()), spans, hashlib.sha256(self.raw[c:d][~gone].tobytes()).hexdigest()))
        size, removed, spans, digest = zip(*rows)
        numbers = [pa.array(x, pa.int64()) for x in (size, removed, spans)]
        return pa.table([self.ids, *numbers, pa.array(digest)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _shared_anchors(table: pa.Table, hot: int) -> pa.Table:
    """For each part's anchors: 0 if one document has it, 1 if several have, 2 if very many have."""
    bodies = [unpack(b) for b in table.column("body")]
    keys = np.concatenate([from_planes(k) for k, _ in bodies])
    _, of = np.unique(keys, return_inverse=True)
    total = np.bincount(of, np.concatenate([n for _, n in bodies]))[of]
    flags = np.split((total > 1).astype(np.uint8) + (total > hot), np.cumsum([len(n) for _, n in bodies])[:-1])
    return to_table([(s.as_py(), number(table.column("target")), pack(f)) for s, f in zip(table.column("source"), flags)])


def earlier_windows(segments: list[list[np.ndarray]]) -> np.ndarray:
    """For each segment, one bit for each of its 50-byte windows: set if a smaller document has the same bytes.

    ``segments``: lists of bytes, sizes, distances to the anchor and documents.
    """
    doc = np.concatenate([s[3] for s in segments])
    size, before = (np.concatenate([s[k] for s in segments]).astype(np.int64) for k in (1, 2))
    start = REACH - 1 - before
    with tempfile.TemporaryFile() as columns:  # a block for each message, column after column
        for text, sizes, left, _ in segments:
            block = np.zeros((COLUMNS, len(sizes)), np.uint8)
            sizes = sizes.astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            block[inside + np.repeat(REACH - 1 - left.astype(np.int64), sizes), row] = text
            columns.write(block.tobytes())
        n = np.array([len(s[1]) for s in segments])
        base = (np.cumsum(n) - n) * COLUMNS
        order, common = np.arange(len(doc)), np.zeros(len(doc) + 1, np.uint8)
        bits = np.zeros(len(doc), np.uint32)
        for column in range(COLUMNS - 1, -1, -1):
            symbols = []
            for where, rows in zip(base, n):
                columns.seek(int(where + column * rows))
                symbols.append(np.frombuffer(columns.read(int(rows)), np.uint8))
            symbol = np.concatenate(symbols)[order]
            moved = np.argsort(symbol, kind="stable")
            order, symbol = order[moved], symbol[moved]
            # Neighbours share one byte more than all that stood between them before, if this byte is the same.
            shortest = np.minimum.reduceat(common, moved + 1)[:-1]
            common[0] = common[-1] = 0
            common[1:-1] = np.where(symbol[1:] == symbol[:-1], np.minimum(shortest, WIDTH) + 1, 0)
            if column < REACH:
                real = (start[order] <= column) & (column + WIDTH <= start[order] + size[order])
                same = np.flatnonzero(common[:-1] < WIDTH)
                first = np.minimum.reduceat(np.where(real, doc[order], np.iinfo(np.int64).max), same)
                earlier = real & (np.repeat(first, np.diff(same, append=len(doc))) < doc[order])
                hit = order[earlier]
                bits[hit] |= np.uint32(1) << (column - start[hit]).astype(np.uint32)
    return bits


def _compare(table: pa.Table) -> pa.Table:
    segments = [unpack(b) for b in table.column("body")]
    parts = np.split(earlier_windows(segments), np.cumsum([len(s[1]) for s in segments])[:-1])
    return to_table([(s.as_py(), number(table.column("target")), pack(b)) for s, b in zip(table.column("source"), parts)])


def remove_repeats(docs: DataFrame, hot: int = HOT) -> DataFrame:
    """Remove every byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of the
    remaining bytes, joined) for every row. Strings are compared in the input, not in what is left,
    and never reach over the end of a document. Null text counts as empty; rows that repeat a doc_id
    don't remove bytes from each other. Rows must have a doc_id; those without are left out.

    ``hot``: the segments of an anchor that more documents have are dealt over several tasks.
    """
    dealt, parts = deal(docs.where("doc_id is not null"), "text")
    groups = dealt.groupBy("part")

    def answers(table: pa.Table, kind: int) -> dict[int, bytes]:
        return {s.as_py(): b.as_py() for s, b, k in zip(*(table.column(c) for c in ("source", "body", "kind"))) if k.as_py() == kind}

    def ask(table: pa.Table) -> pa.Table:
        return _Part(table, parts).anchors(number(table.column("part")))

    def shared_anchors(table: pa.Table) -> pa.Table:
        return _shared_anchors(table, hot)

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return to_table([])
        part = _Part(table, parts)
        part.select(answers(told, 1))
        return part.segments(number(table.column("part")))

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(table, parts)
        part.select(answers(told, 1))
        return part.result(answers(told, 2))

    shared = groups.applyInArrow(ask, MESSAGE).groupBy("target").applyInArrow(shared_anchors, MESSAGE).selectExpr("*", "1 as kind")
    sent = groups.cogroup(shared.groupBy("target")).applyInArrow(send, MESSAGE)
    compared = sent.groupBy("target").applyInArrow(_compare, MESSAGE).selectExpr("*", "2 as kind")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return groups.cogroup(shared.union(compared).groupBy("target")).applyInArrow(finish, schema)
