"""Each stage of the corpus pipeline does its work on the stored documents and on rows added here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from meshwork.llm.queries import read_tokenizer
from tests.conftest import data_root


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").cache()


def with_text(docs, doc_id: int, text):
    """One more row like the first of ``docs``, with another id and text."""
    first = docs.orderBy("doc_id").limit(1)
    return first.withColumns({"doc_id": F.lit(doc_id).cast("long"), "text": F.lit(text).cast("string")})


def test_rejected_documents_go(spark, docs):
    added = docs.union(with_text(docs, 10**9, "too short")).union(with_text(docs, 10**9 + 1, None))
    kept = pipeline.keep_good(spark, added, data_root("sf0.001"))
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids) > docs.count() / 2 and not ids & {10**9, 10**9 + 1}


def test_one_document_of_each_group_stays(spark, docs):
    before = pipeline.drop_near_copies(spark, docs, "").select("doc_id").collect()
    copies = docs.withColumn("doc_id", F.col("doc_id") + 10**9)
    after = pipeline.drop_near_copies(spark, docs.union(copies), "")
    assert after.columns == docs.columns and sorted(after.select("doc_id").collect()) == sorted(before)


def test_personal_data_is_replaced_and_the_length_follows(spark, docs):
    # The address is made up.
    added = docs.union(with_text(docs, 10**9, "write to a.b@mail.example.org today"))
    rows = {r["doc_id"]: r for r in pipeline.redact_personal_data(spark, added, "").collect()}
    assert len(rows) == added.count()
    assert rows[10**9]["text"] == "write to <email> today" and rows[10**9]["n_chars"] == 22


def test_mix_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() > 0
    assert mixed.distinct().exceptAll(docs.distinct()).isEmpty()


def test_tokens_equal_those_of_the_tokenizer(spark, docs):
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: list(r["ids"]) for r in pipeline.tokenize(spark, docs, "").collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_stages_accept_an_empty_table(spark, docs):
    none = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, data_root("sf0.001")).isEmpty()
