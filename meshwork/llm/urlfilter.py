"""URL filter: exact membership of listed keys through a cascade of Bloom filters.

A single Bloom filter never misses a listed key but lets some others through.  When every key that
will ever be asked is known -- here, the keys of the corpus itself -- those false positives can be
listed too: level 1 encodes the listed keys, level 2 the unlisted keys that pass level 1, level 3
the listed keys that pass level 2, and so on until nothing is left.  The first level that rejects a
key then decides exactly, so filtering the corpus is a plain projection: no join and no shuffle of
the pages.

The levels travel inside the query plan, so their size is checked: a list that needs more than
``max_bytes`` of filter is answered by an ordinary join on the key instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.text import lower_ascii


# False-positive rate of every level after the first: few levels, at under five bits a key.
DEEPER_RATE = 0.1


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url``: after the first ``://`` up to ``/``, ``?``, ``#`` or the end;
    empty for NULL and for text without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of ``url``: after the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Level:
    """One Bloom filter: ``words`` of 64 bits and the number of hash probes."""

    words: list[int]
    probes: int
    seed: int

    def may_contain(self, key: Column) -> Column:
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for place in _places(key, len(self.words) * 64, self.probes, self.seed):
            word = F.element_at(table, (F.shiftright(place, 6) + 1).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, bits: int, probes: int, seed: int) -> list[Column]:
    """Bit numbers of a key: double hashing from two seeded hashes, kept short of overflow."""
    first, step = (F.shiftrightunsigned(F.xxhash64(key, F.lit(2 * seed + i)), 16) for i in (0, 1))
    return [F.pmod(first + step * F.lit(i), F.lit(bits)) for i in range(probes)]


def _build_level(keys: DataFrame, size: int, rate: float, seed: int) -> Level:
    """A Bloom filter of ``size`` keys with about ``rate`` false positives."""
    probes = max(1, round(-math.log2(rate)))
    words = max(1, math.ceil(size * -math.log(rate) / math.log(2) ** 2 / 64))
    place = F.explode(F.array(*_places(F.col("key"), words * 64, probes, seed)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))
    set_words = keys.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("w")).agg(F.bit_or(bit).alias("v"))
    filled = [0] * words
    for row in set_words.collect():
        filled[row["w"]] = row["v"]
    return Level(filled, probes, seed)


@dataclass
class Cascade:
    """Alternating levels; odd levels hold listed keys, even levels unlisted ones."""

    levels: list[Level]

    def contains(self, key: Column) -> Column:
        """True exactly for the listed keys, for any key of the universe it was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            inside = self.levels[depth].may_contain(key)
            answer = F.when(inside, answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = 8 << 20) -> Cascade | None:
    """Cascade for the distinct ``key`` values of ``listed`` among those of ``universe``.

    NULL keys are ignored.  Listed keys outside the universe are left out, since nothing will ask
    for them.  Returns None when the first level alone would exceed ``max_bytes``.
    """
    keys = universe.select("key").filter("key IS NOT NULL").distinct()
    marks = listed.select("key").filter("key IS NOT NULL").distinct().withColumn("listed", F.lit(True))
    marked = keys.join(marks, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {row["listed"]: row["count"] for row in marked.groupBy("listed").count().collect()}
        inside, outside = sizes.get(True, 0), sizes.get(False, 0)
        levels: list[Level] = []
        rate = min(0.5, max(1e-9, inside / (math.sqrt(2) * max(1, outside))))
        if inside * -math.log(rate) / math.log(2) ** 2 / 8 > max_bytes:
            return None
        current, side, size = marked, True, inside
        while size:
            level = _build_level(current.filter(F.col("listed") == side), size, rate, len(levels))
            levels.append(level)
            passing = current.filter((F.col("listed") == side) | level.may_contain(F.col("key")))
            side, rate = not side, DEEPER_RATE
            current = passing
            size = current.filter(F.col("listed") == side).count()
        return Cascade(levels)
    finally:
        marked.unpersist()


def mark_listed(df: DataFrame, key: str, listed: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: is the value of column ``key`` in ``listed.key``?
    NULL keys are not listed."""
    cascade = build_cascade(listed, df.select(F.col(key).alias("key")))
    if cascade is not None:
        return df.withColumn(flag, F.coalesce(cascade.contains(F.col(key)), F.lit(False)) & F.col(key).isNotNull())
    marks = listed.select(F.col("key").alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rule_keys(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The host suffixes and path prefixes of an address that have the shape of some rule."""
    shapes = sorted({(h.count(".") + 1, len(p)) for _, h, p in rules})
    return F.array_distinct(
        F.array(*[F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, n)) for labels, n in shapes])
    )


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], blocked: DataFrame, url: str = "url"
) -> DataFrame:
    """Judge every row of ``pages`` by rules and by a list of blocked addresses.

    ``rules`` are ``(verdict, host, path)``; a rule fits its host with all subdomains when the
    path starts with the rule's, and the longest fitting rule wins.  A page without a rule is
    blocked when its address (host and path) is in ``blocked.key``.  Both memberships go through
    cascades.  Adds ``host``, ``path``, ``rule`` and ``verdict``; columns of these names in
    ``pages`` are replaced.  Rows without a usable url have empty host and path and are allowed.
    """
    kept = pages.drop("host", "path", "rule", "verdict", "_address", "_keys", "_blocked")
    parsed = kept.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    parsed = parsed.withColumn("_address", F.concat("host", "path"))
    parsed = parsed.withColumn("_keys", _rule_keys(F.col("host"), F.col("path"), rules))
    names = F.array(*[F.lit(h + p) for _, h, p in rules])
    rule_rows = pages.sparkSession.range(1).select(F.explode(names).alias("key"))
    by_rule = build_cascade(rule_rows, parsed.select(F.explode("_keys").alias("key")))
    fitting = F.filter("_keys", by_rule.contains)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    blocking = [h + p for verdict, h, p in rules if verdict == "block"]
    judged = mark_listed(parsed, "_address", blocked, "_blocked").withColumn("rule", longest["key"])
    verdict = (
        F.when(F.col("rule").isin(blocking), "block")
        .when(F.col("rule").isNotNull(), "allow")
        .when(F.col("_blocked"), "block")
        .otherwise("allow")
    )
    return judged.withColumn("verdict", verdict).drop("_address", "_keys", "_blocked")


def thin_addresses(pages: DataFrame, least_words: int = 50) -> DataFrame:
    """Addresses (``key``) all of whose crawled pages show fewer than ``least_words`` words."""
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*+>", " ")
    counted = pages.select(
        F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("key"),
        F.regexp_count(visible, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    return counted.groupBy("key").agg(F.max("words").alias("words")).filter(
        (F.col("words") < least_words) & (F.col("key") != "")
    ).select("key")
