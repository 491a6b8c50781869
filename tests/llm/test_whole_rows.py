"""Periodic runs, token counts and manifests against plain Python, on rows made up here."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmill.llm.merkle import build_manifest, fold_path, hex_text
from gridmill.llm.periodic_runs import collapse_runs, find_runs
from gridmill.llm.queries import checked_rows, run_summaries
from gridmill.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use inside; such columns of the input must not disturb them.
CLASHING = ("tree", "digest", "at", "n", "path", "row", "part", "runs", "collapsed", "piece", "length")

TEXTS = [
    None, "", " \n ", "one", "la la la la la la", "la la la la la", "a b a b a b a b c", "x " + "one two three " * 5 + "one y\n",
    "line one\nline two\n" * 4, "don't stop  now\t\tit's 42 000 cafés 世界 \U0001f600 <|endoftext|> end", "a" + " " * 2_000 + "b",
    "same text", "same text",
]


def _docs(spark, texts=TEXTS):
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "", "b", "é"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[-1:]] if rows else [], SCHEMA)
    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])


def _runs(words, least=6, repeats=4):
    """Runs as (start, length) with their period, by trying every period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i - start + q >= max(least, repeats * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return found


@pytest.mark.parametrize("least, repeats", [(6, 4), (2, 2), (12, 4)])
def test_runs_equal_trying_every_period(least, repeats):
    rng = random.Random(least)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds = rng.choice([1, 2, 3, 8])
            text, unit = ([rng.randrange(kinds) for _ in range(rng.randint(0, most))] for most in (50, 9))
            cut = rng.randint(0, len(text))
            texts.append(text[:cut] + (unit * 9)[: rng.randint(0, 9 * len(unit))] + text[cut:])
        first = np.cumsum([0, *map(len, texts)])
        words = np.array([w for text in texts for w in text], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        want = {i: runs for i, text in enumerate(texts) if (runs := _runs(text, least, repeats))}
        assert find_runs(words, first, least, repeats) == want


def test_very_long_periodic_text():
    words = np.tile(np.arange(7, dtype=np.uint64), 20_000)
    assert find_runs(words, np.array([0, len(words)]), 6, 4) == {0: {(0, len(words)): 7}}


def test_collapsed_texts_and_summaries(spark):
    got = {r.doc_id: r for r in collapse_runs(_docs(spark)).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        if text and " " in text:  # not white space here
            words = text.encode().split()
            words = [w.decode() for w in words]
        runs = sorted((s, q, n) for (s, n), q in _runs(words).items())
        assert [(r.start, r.period, r.length) for r in got[i].runs] == runs
        repeats = {k for s, q, n in runs for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)
    assert got[6].collapsed == "a b c" and not got[5].runs
    rows = run_summaries(_docs(spark)).collect()
    assert len(rows) == len(TEXTS) + 1
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[7].n_runs, by_id[7].start, by_id[7].length, by_id[7].period, by_id[7].exponent_milli) == (1, 1, 16, 3, 5333)
    assert by_id[7].runs_sha256 == hashlib.sha256(b"1,16,3\n").hexdigest()
    assert by_id[0].start is None and by_id[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        whole = Tokenizer.from_file(path)
        count = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        whole = SentencePieceProcessor(model_file=path)
        count = lambda text: len(whole.encode(text))
    rng = random.Random(1)
    odd = ["a", "B", " ", "  ", "\n", "\t", "'s", "'ll", "7", "٠", "é", "　", "​", "世", "̀", "!", "\x1c", "\x85"]
    texts = [*TEXTS, *["".join(rng.choices(odd, k=15)) for _ in range(300)]]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(_docs(spark, texts), path, frequent=20, sample=50).collect()}
    assert got == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}


def _tree(digests, arity):
    """The top of a tree over ``digests`` and each leaf's siblings on the way up, before and after it."""
    nodes, paths = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        parents = []
        for a in range(0, len(nodes), arity):
            run = [d for d, _ in nodes[a : a + arity]]
            below = [leaves for _, leaves in nodes[a : a + arity]]
            for k, leaves in enumerate(below):
                for i in leaves:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append((hashlib.sha256("".join(run).encode()).hexdigest(), sum(below, [])))
        nodes = parents
    return nodes[0][0], paths


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_equals_trees_built_one_by_one(spark, arity):
    docs = _docs(spark, [*TEXTS, *map(str, range(40))])
    cells = lambda r: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text))
    sources = {}
    for r in docs.collect():
        sources.setdefault(r.source, []).append((r.doc_id, hashlib.sha256(cells(r).encode()).hexdigest()))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in sorted(sources[s])], arity) for s in names}
    root, above = _tree([trees[s][0] for s in names], arity)
    want = []
    for s, up in zip(names, above):
        want += [(i, leaf, trees[s][0], root, path + up) for (i, leaf), path in zip(sorted(sources[s]), trees[s][1])]
    manifest = build_manifest(docs, arity=arity)
    siblings = F.transform("path", lambda p: F.struct(hex_text(p["before"]).alias("before"), hex_text(p["after"]).alias("after")))
    got = manifest.select("doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], siblings.alias("path"))
    assert sorted((*r[:4], [tuple(p) for p in r.path]) for r in got.collect()) == sorted(want)
    assert manifest.where(fold_path(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = _docs(spark).withColumn("received_text", F.replace("text", F.lit("\n"), F.lit("")))
    changed = {i for i, t in enumerate(TEXTS) if t and "\n" in t}
    assert {r.doc_id for r in checked_rows(docs).where("not verified").collect()} == changed


def test_empty_tables(spark):
    docs = _docs(spark, []).withColumn("received_text", F.col("text"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert checked_rows(docs).collect() == run_summaries(docs).collect() == count_tokens(docs, path).collect() == []
