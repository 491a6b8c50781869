"""URL rules, benchmark decontamination, packing and the corpus pipeline."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridmill.llm import decontaminate, queries
from gridmill.llm.decontaminate import align, drop_leaks, find_leaks
from gridmill.llm.encoders import load_encoder
from gridmill.llm.packing import pack_documents, plan_sequences
from gridmill.llm.url_filter import build_cascade, judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_rules(spark, sf_mid):
    odd = [None, "", "example.net/en/", "http://", "http://NET/", "http://net", "https://a.example.net/en/x?y", "x://example.com/de/#a://b.net/", "http://bnet/x"]
    odd += ["http://a.b.c.d.org/fr/", "http://org?/fr/", "http://İ.NET/\n/x", "http://example.com/de/" + "x" * 50_000, "http://..net//"]
    pages = [(r.page_id, r.url) for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()] + [(None, u) for u in odd]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), RULES).collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(((i, *plain_verdict(u)) for i, u in pages), key=key)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 20_000, 37).selectExpr("concat('k', id) as key")
    cascade = build_cascade(listed, universe)
    assert len(cascade.levels) > 1
    found = universe.where(cascade.has(universe["key"]))
    assert found.count() == listed.count() and found.join(listed, "key", "left_anti").isEmpty()


def words(seed, n):
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


def test_leaks(spark):
    item = words(1, 40)
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    shorter = item[:12] + item[15:]
    texts = [words(2, 200), words(3, 90) + item + words(4, 90), words(5, 50) + edited, shorter, item[:10] + words(6, 60), []]
    rows = [(i, " ".join(t).upper() if i == 1 else " ".join(t), 0) for i, t in enumerate(texts)] + [(9, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, " ".join(words(8, 30)))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (3, 7)} and found[1, 7] == 1
    assert drop_leaks(docs.selectExpr("cast(null as long) as doc_id", "text"), benchmark).count() == 4
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4, 5, 9}
    assert find_leaks(docs, benchmark.where("false")).count() == 0 and find_leaks(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("whole_copies", [0, 1])
def test_leaks_of_an_edited_item_in_many_documents(spark, whole_copies):
    item = words(1, 40)
    edited = [w if i % 5 else "other" for i, w in enumerate(item)]
    texts = [words(100 + i, 20) + edited + words(200 + i, 20) for i in range(15)] + [item] * whole_copies
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == set(range(len(texts)))


def test_leaks_of_a_long_part_of_an_item(spark):
    short, long = words(1, 59), words(2, 500)
    texts = [words(3, 50) + short[10:40] + words(4, 50), long[250:450], long[100:125], long[100:124], short[:24]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(short)), (8, " ".join(long))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 7), (1, 8), (2, 8)}


def test_leaks_of_items_with_a_common_stem(spark, monkeypatch):
    stem = words(1, 12)
    items = [stem + words(50 + i, 5 + i % 30) for i in range(60)] + [stem, stem * 2, words(1, 12)[:2]]
    edited = [[w if i % 4 else "other" for i, w in enumerate(item)] for item in items[:60]]
    texts = [words(200 + i, 70) + text + words(300 + i, 70) for i, text in enumerate([*edited, *items, stem[:8], stem[3:]])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {tuple(r) for r in find_leaks(docs, benchmark).collect()}
    assert {(i, i) for i in range(60)} | {(60 + i, i) for i in range(62)} <= {(d, i) for d, i, _ in found}
    # With no seed counted as common, every item of every seed is aligned.
    every = decontaminate.Items(list(range(len(items))), pa.array([" ".join(t) for t in items]), 0.6)
    monkeypatch.setattr(decontaminate, "RARE_SEED_ITEMS", 10**9)
    assert found == set(decontaminate._search(every, pa.array([" ".join(t) for t in texts]), 0.6))


def test_leaks_of_whole_items(spark, sf_mid):
    docs, items = (spark.read.parquet(f"{sf_mid}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    wanted = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    assert wanted <= {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf_mid).collect()}


def test_alignment_equals_smith_waterman():
    rng = np.random.default_rng(2)
    for _ in range(30):
        a, b = (rng.integers(1, 6, rng.integers(3, 15)).astype(np.uint64) for _ in range(2))
        cells = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                cells[i + 1, j + 1] = max(0, cells[i, j] + (1 if x == y else -0.5), cells[i, j + 1] - 0.5, cells[i + 1, j] - 0.5)
        assert align(a, b[None])[0] == pytest.approx(cells.max() / len(a))


def test_token_ids_equal_the_tokenizer():
    path = queries.tokenizer_path()
    whole, encode = Tokenizer.from_file(path), load_encoder(path).ids
    texts = ["", " \n\n  a  ", "<|endoftext|> x<|endoftext|>", "x\u0085y \u00a0", "𝔘 ́a٣٤²½ Ⅷ", "it's we'll I'LL", "\0\x1c\x1da\x1f", "a" * 3000, " " * 3000, "a" + " " * 1_200_000 + "b", "한국어 ไทย\r\n\t"]
    for text in texts:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing(spark, sf_mid):
    path = queries.tokenizer_path()
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 30_000)], docs.schema))
    pieces = pack_documents(docs, path, with_ids=True).toPandas()
    encode = load_encoder(path).ids
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(pieces.doc_id) == set(texts)
    for doc, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = [*encode(texts[doc] or "").tolist(), 2]
        assert np.concatenate(own.ids.to_list()).tolist() == ids
        assert own.piece.tolist() == list(range(len(own))) and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert (own.length[own.piece > 0] == 1024).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in own.ids]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 1024
    assert pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / 1024 + 1
    assert pack_documents(docs.where("false"), path).count() == 0


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(4)
    for full, n in ((16, 50), (64, 1000), (128, 0)):
        counts = np.bincount(rng.integers(1, full + 1, n), minlength=full + 1)
        used = np.zeros(full + 1, int)
        for pattern, times in plan_sequences(counts):
            assert sum(k * m for k, m in pattern.items()) <= full
            for k, m in pattern.items():
                used[k] += m * times
        assert (used == counts).all()


def test_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf_small).cache()
        assert after.schema.names == docs.schema.names and after.join(before, "doc_id", "left_anti").isEmpty(), name
        assert after.count() > 0.7 * before.count(), name
        before = after
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_pipeline_on_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    empty = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0, name


def test_pieces_of_arrow_batches_start_anywhere():
    from gridmill.llm.text import text_bytes

    column = pa.array(["ab", None, "", "é"]).slice(1)
    raw, offsets = text_bytes(column)
    assert raw.tobytes().decode() == "é" and offsets.tolist() == [0, 0, 0, 2]
