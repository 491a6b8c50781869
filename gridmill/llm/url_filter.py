"""Exact list membership for URL keys without a join: a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the keys of the collection that pass the
first one by chance, the third the listed keys that pass the second by chance, and so on until no
key is wrong. A key is looked up level by level; the first filter that lacks it decides. For every
key of the collection the answer is exact. The filters' size follows the list, not the collection.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.exact_dedup import UPPER
from gridmill.session import write_table

#: Largest filter that tasks may get, in 64-bit words (64 MB).
MOST_WORDS = 8 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``table`` has a single row with its bits as an array of longs."""

    table: DataFrame
    number: int
    n_bits: int
    n_hashes: int

    def has(self, key: Column) -> Column:
        words = self.table.scalar()
        bits = [_bit(key, self.number, i, self.n_bits) for i in range(self.n_hashes)]
        tests = [F.get(words, F.shiftright(b, 6).cast("int")).bitwiseAND(_mask(b)) != 0 for b in bits]
        return functools.reduce(lambda a, b: a & b, tests)


def _bit(key: Column, level: int, i: int, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits).cast("long"))


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))


def _build_level(keys: DataFrame, n_keys: int, n_outside: int, number: int) -> Level:
    """A filter over ``keys`` that few of ``n_outside`` other keys pass."""
    rate = min(0.5, n_keys / max(1, n_outside) / math.sqrt(2)) if number == 1 else 0.5
    n_hashes = max(1, round(math.log2(1 / rate)))
    n_words = max(1, math.ceil(n_keys * n_hashes / math.log(2) / 64))
    if n_words > MOST_WORDS:
        raise ValueError(f"a list of {n_keys} keys needs {n_words * 8} bytes of filter; the limit is {MOST_WORDS * 8}")
    n_bits = n_words * 64
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), number, i, n_bits) for i in range(n_hashes)])).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(_mask(F.col("bit"))).alias("word"))
    every = keys.sparkSession.range(n_words).withColumnRenamed("id", "at").join(words, "at", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0).cast("long")).alias("word")))).alias("all"))
    return Level(write_table(row.select(F.col("all.word").alias("words")), "url-filter"), number, n_bits, n_hashes)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def has(self, key: Column) -> Column:
        """True if ``key`` is listed; exact for every key that the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.has(key), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters that tell ``listed`` keys from all others in ``universe``; both have a column ``key``.

    Null and repeated keys are ignored. An empty list gives a cascade that has no key.
    """
    inside = write_table(listed.where("key is not null").select("key").distinct(), "url-listed")
    outside = write_table(universe.where("key is not null").select("key").distinct().join(inside, "key", "left_anti"), "url-others")
    levels: list[Level] = []
    n_inside, n_outside = inside.count(), outside.count()
    while n_inside:
        levels.append(level := _build_level(inside, n_inside, n_outside, len(levels) + 1))
        wrong = outside.where(level.has(F.col("key")))
        inside, outside, n_outside = wrong, inside, n_inside
        n_inside = inside.count()
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    ``rules``: (host, path, "block" or "allow"). A rule fits its host and all subdomains if the
    URL's path starts with the rule's path. Returns page_id, host, path, rule (host and path
    together, null if none fits) and verdict. A URL that no rule fits is on no list and allowed.
    Every page gives one row, also with a null, empty or malformed URL.
    """
    spark: SparkSession = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(p) for _, p, _ in rules}) or [0]
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    universe = urls.select(F.explode(keys).alias("key")).distinct()
    listed = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    any_rule = build_cascade(listed, universe)
    blocked = build_cascade(listed.where("verdict = 'block'"), universe)
    # Subqueries can't stand inside lambdas, so each key gets a row; a page's rows meet again in the
    # task that made them, before the shuffle.
    fits = F.when(any_rule.has(F.col("key")), F.struct(F.length("key").alias("n"), F.col("key").alias("key")))
    return (
        urls.withColumn("row", F.monotonically_increasing_id())
        .select("row", "page_id", "host", "path", F.explode_outer(keys).alias("key"))
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(fits)["key"].alias("rule"))
        .select("page_id", "host", "path", "rule", F.when(blocked.has(F.col("rule")), "block").otherwise("allow").alias("verdict"))
    )
