"""SimHash near-duplicates: 64-bit fingerprints matched through Golay codewords.

Two documents are linked when their fingerprints differ in at most four bits.  Such pairs are
found by equality of keys.  The perfect Golay code (23 bits, 4096 codewords) tolerates errors
inside a key: every 23-bit segment lists the codewords within four bits of it -- one or six of
them -- and two segments that differ in at most two bits always share a codeword.

A fingerprint has three segments (23, 23 and 18 bits).  Four errors leave one of two cases:

* some segment is intact, and another has at most two errors: key = intact segment + codeword;
* every segment has an error, so at least two have exactly one, and one half of each of those is
  intact: key = two intact halves + a codeword of the remaining segment.

Fingerprints that share a key are compared, so exactly the pairs within four bits link.  Linked
groups come from connected components over the distinct fingerprints; within a key only a
spanning set of links is passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.components import connected_components
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir

HASH_SEED = 42
MAX_BITS = 4

# Segments as (lowest bit, bits), and the two halves of each.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
HALVES = (((0, 11), (11, 12)), ((23, 11), (34, 12)), ((46, 9), (55, 9)))
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_table() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the error patterns of up to four bits that cause it (padded to six) and
    their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table, used = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, syndrome in zip(patterns, _syndrome(patterns)):
        table[syndrome, used[syndrome]] = pattern
        used[syndrome] += 1
    return table, used


_ERRORS, _ERROR_COUNTS = _error_table()
_SYNDROMES = _syndrome(np.arange(1 << 23)).astype(np.int16)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles'
    hashes.  Texts shorter than a shingle hash their whole word sequence; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - words_per_shingle + 1)
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[-n:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        pairs = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in pairs], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; NULL texts have no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints, pa.int64())})

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the position each key belongs to."""
    values = prints.view(np.uint64)

    def bits(part: tuple[int, int]) -> np.ndarray:
        return ((values >> np.uint64(part[0])) & np.uint64((1 << part[1]) - 1)).astype(np.int64)

    keys, owners = [], []
    family = 0
    for z, segment in enumerate(SEGMENTS):
        word = bits(segment)
        syndrome = _SYNDROMES[word]
        at, which = np.nonzero(np.arange(6) < _ERROR_COUNTS[syndrome][:, None])
        codeword = (word[at] ^ _ERRORS[syndrome[at], which]) >> 11
        x, y = (i for i in range(3) if i != z)
        exact = [bits(SEGMENTS[x]), bits(SEGMENTS[y])]
        exact += [bits(a) << 12 | bits(b) for a in HALVES[x] for b in HALVES[y]]
        for part in exact:
            keys.append((np.int64(family) << 40) | (part[at] << 12) | codeword)
            owners.append(at)
            family += 1
    return np.concatenate(keys), np.concatenate(owners)


def link_group(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among distinct fingerprints: each linked one with the smallest of its group.

    Stops as soon as everything is connected, so a dense group costs a few passes, not all pairs.
    """
    group = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.bitwise_count(prints ^ prints[i]) <= max_bits
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            if not group.any():
                break
    linked = np.nonzero(group != np.arange(len(prints)))[0]
    return prints[linked], prints[group[linked]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows (key, fingerprint) sorted by key; a key may span batches."""
    held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)

    def compare(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.nonzero(np.diff(keys, prepend=keys[:1] - 1))[0]
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [prints[near]], [prints[near + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            left, right = link_group(prints[start : start + size], max_bits)
            a.append(left)
            b.append(right)
        links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
        return pa.record_batch({"src": pa.array(links[0]), "dst": pa.array(links[1])})

    for batch in batches:
        keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
        prints = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        whole = np.searchsorted(keys, keys[-1])
        held_keys, held = keys[whole:], prints[whole:]
        if whole:
            yield compare(keys[:whole], prints[:whole])
    if len(held):
        yield compare(held_keys, held)


def near_duplicates(documents: DataFrame, words_per_shingle: int, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at
    most ``max_bits`` bits (up to 4); documents without words share fingerprint 0 and link like
    any others.  Only ``doc_id`` and ``text`` are read.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    spark = documents.sparkSession
    workdir = fresh_dir(spark, "simhash")
    prints = materialize(fingerprints(documents, words_per_shingle), f"{workdir}/prints")
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), f"{workdir}/distinct"
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for at in range(0, len(values), 4096):
                keys, owners = match_keys(values[at : at + 4096])
                yield pa.record_batch({"key": pa.array(keys), "fingerprint": pa.array(values[at + owners])})

    links = (
        distinct.select("fingerprint")
        .mapInArrow(keyed, "key long, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _links(batches, max_bits), "src long, dst long")
        .distinct()
    )
    edges = materialize(links, f"{workdir}/links")
    groups = connected_components(
        spark, edges, distinct.select(F.col("fingerprint").alias("id")), f"{workdir}/components"
    )
    # Both tables are written before they are joined: a plain join can broadcast the one or split
    # a large group, which one planned together with the aggregation can't.
    members = materialize(
        distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint"), f"{workdir}/members"
    )
    smallest = materialize(
        members.groupBy("component").agg(F.min("first_doc").alias("component_id")), f"{workdir}/smallest"
    )
    named = materialize(members.join(smallest, "component").select("fingerprint", "component_id"), f"{workdir}/named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
