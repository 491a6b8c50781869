"""Language, quality and language-model operators: brute force, held-out accuracy and odd rows."""

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from gridmill.llm import queries
from gridmill.llm.language_id import drop_wrong_language, fit_languages, identify_languages
from gridmill.llm.language_model import discounts, score_texts
from gridmill.llm.quality import fit_quality, score_quality, word_vectors

END = object()


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


def plain_scores(rows):
    """The base model and interpolated modified Kneser-Ney over word pairs, by dictionaries."""
    count, pairs = collections.Counter(), collections.Counter()
    for _, text, learned in rows:
        if learned:
            words = tokens(text)
            count.update(words)
            pairs.update(zip([END, *words], words))
    total, kinds = sum(count.values()), len(count)
    before = collections.Counter(w for _, w in pairs)
    cut, own_cut = (discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for c in (pairs, before))
    after = collections.defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)
    spare = sum(own_cut[min(n, 3)] for n in before.values()) if pairs else 1

    def alone(w):
        return (before[w] - own_cut[min(before[w], 3)] + spare / (kinds + 1)) / max(len(pairs), 1)

    def follows(v, w):
        if v not in after:
            return alone(w)
        n, seen = pairs[v, w], after[v]
        return (n - cut[min(n, 3)] + sum(cut[min(k, 3)] for k in seen) * alone(w)) / sum(seen)

    out = {}
    for i, text, _ in rows:
        words = tokens(text)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        score = sum(math.log10(follows(v, w)) for v, w in zip([END, *words], words))
        out[i] = (len(words), sum(count[w] > 0 for w in words), total, base, score)
    return out


def check_scores(docs, learn):
    rows = [(r.doc_id, r.text, r.learn) for r in docs.select("doc_id", "text", learn.alias("learn")).collect()]
    got = {r.doc_id: tuple(r)[2:] for r in score_texts(docs, learn).collect()}
    wanted = plain_scores(rows)
    assert set(got) == set(wanted)
    for i, row in wanted.items():
        assert got[i] == pytest.approx(row, rel=1e-9, abs=1e-9)


def test_language_model_equals_plain_python(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    check_scores(docs, F.col("doc_id") % 7 != 0)


def test_language_model_on_odd_rows(spark):
    texts = [(1, "A a\tb"), (2, None), (3, ""), (4, "a b a b a b c"), (5, "é \x1f d"), (6, "a " * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, learn string")
    check_scores(docs, F.col("doc_id") != 5)
    check_scores(docs, F.lit(False))
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_language_model_beats_the_base_on_held_out_text(spark, sf_mid):
    scores = queries.text_likelihoods(spark, sf_mid).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > 0.9 * scores[1]


def test_languages_on_held_out_text(spark, sf_mid):
    found = queries.languages(spark, sf_mid).where("held_out")
    right = found.join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_a_language_with_one_text_beside_a_large_one(spark):
    # Made-up text: random letters with about a million different runs of four, each at least twice.
    large = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz0123456789!?;:", k=1_500_000))
    docs = spark.createDataFrame([(1, large, "xx"), (2, large, "xx"), (3, "der Hund mag Katzen", "de")], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert model.languages == ["de", "xx"]
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "xx", 2: "xx", 3: "de"}


def test_languages_on_odd_rows(spark):
    # Made-up sentences for the test.
    texts = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3!", "de"), (5, "", None), (6, "THE DOG", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r.doc_id for r in drop_wrong_language(docs, model).collect()} == {1, 2, 6}
    wrong = spark.createDataFrame([(7, "the cat and the dog and the cat", "de"), (8, "the dog", "xx")], docs.schema)
    assert {r.doc_id for r in drop_wrong_language(docs.union(wrong), model).collect()} == {1, 2, 6, 8}
    empty = docs.where("false")
    assert fit_languages(empty) is None and identify_languages(empty, None).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_quality_on_held_out_labels(spark, sf_mid):
    scores = queries.quality_scores(spark, sf_mid)
    assert scores.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    known = scores.where("held_out").join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    assert known.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, ""), (4, "?!" * 9000), (5, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, None), (9, 1)], "doc_id long, quality int")
    vectors = word_vectors(docs)
    network = fit_quality(docs.withColumn("quality", F.lit("x")), labels, vectors)
    assert all(0 <= r.score <= 1 for r in score_quality(docs, vectors, network).collect())
    assert fit_quality(docs, labels.where("false"), vectors) is None
    assert {r.score for r in score_quality(docs, vectors, None).collect()} == {0.5}


def test_tokenizer_folder_is_a_setting():
    assert queries.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
