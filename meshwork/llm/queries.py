"""Corpus operators applied to stored tables: one ``f(spark, root)`` per result.

Each function reads whole tables from ``root``, runs its operator with production settings and
returns one compact row per input row.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm import embedlink, licenses, mixing, piecebpe, pii, quality, simhash, tokenfile, urlfilter, wordbpe
from meshwork.runtime import fresh_dir

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
SOURCE_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_tokenizer(name: str) -> str:
    """JSON definition of a tokenizer in the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded with a byte-level
    vocabulary and decoded again."""
    definition = read_tokenizer("byte_bpe_50k.json")
    pieces = spark.sparkContext.broadcast(wordbpe.byte_pieces(definition))

    def digests(doc_ids: pa.Array, encoded: list[np.ndarray]) -> pa.RecordBatch:
        spelled = [",".join(map(str, ids.tolist())).encode() for ids in encoded]
        decoded = [wordbpe.decode_ids(ids, pieces.value).encode() for ids in encoded]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids_sha256": pa.array(hashlib.sha256(s).hexdigest() for s in spelled),
                "decoded_sha256": pa.array(hashlib.sha256(d).hexdigest() for d in decoded),
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return wordbpe.map_encoded(_table(spark, root, "documents"), definition, digests, schema)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded with a SentencePiece
    model and decoded again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def digests(pieces: piecebpe.PieceModel, doc_ids: pa.Array, encoded: list[np.ndarray]) -> pa.RecordBatch:
        spelled = (",".join(map(str, ids.tolist())).encode() for ids in encoded)
        decoded = (pieces.decode(ids).encode() for ids in encoded)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids_sha256": pa.array(hashlib.sha256(s).hexdigest() for s in spelled),
                "decoded_sha256": pa.array(hashlib.sha256(d).hexdigest() for d in decoded),
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return piecebpe.map_encoded(_table(spark, root, "documents"), model, digests, schema)


def quality_ratings(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    probability) of every document."""
    documents = _table(spark, root, "documents")
    return quality.rate_quality(documents, quality.train_quality(documents, _table(spark, root, "labels")))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups by four-word SimHash."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), words_per_shingle=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page: rules first, then the list of
    addresses that only ever served thin pages."""
    pages = _table(spark, root, "pages")
    judged = urlfilter.judge_urls(pages.select("page_id", "url"), URL_RULES, urlfilter.thin_addresses(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words of each document that the mix takes."""
    mix = mixing.mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score): license
    phrases and notices of every document; label lists are sorted and comma-joined."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    joined = {c: F.array_join(F.array_sort(F.array_distinct(c)), ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): personal data of every
    document, as counts, a digest of the fixed formats and the list of all spans."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_pii(documents, pii.train_span_model(documents)).select("doc_id", "pii")
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.PATTERNS))
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.PATTERNS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("pii")).alias("spans")
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors with cosine 0.9 or more are linked and the
    smallest id of each group is kept."""
    linked = embedlink.link_embeddings(_table(spark, root, "embeddings"), cosine=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): all texts written as compressed token files, each
    document ended by id 2, and read back."""
    path = fresh_dir(spark, "tokens")
    tokenfile.write_tokens(_table(spark, root, "documents"), read_tokenizer("word_bpe_49k.json"), 2, path)
    found = tokenfile.read_tokens(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return found.withColumnRenamed("value", "ids_crc32")
