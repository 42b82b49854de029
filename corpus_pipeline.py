"""Prepare a corpus for training: filter, deduplicate, redact, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root) and returns a DataFrame; all
but the last return rows with the columns of ``documents``.  ``run`` applies them to the
``documents`` table under ``root``, writing every stage's result and reading it again, so a later
stage never repeats an earlier one's work.

A NULL text counts as empty, so the first stage drops it. Texts are read whole, however long. An
empty table gives an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm import mixing, pii, quality, simhash, wordbpe
from meshwork.llm.queries import SOURCE_WEIGHTS, read_tokenizer
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules or the classifier reject."""
    model = quality.train_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near copies."""
    groups = simhash.near_duplicates(docs, words_per_shingle=4)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    clean = pii.redact(docs, pii.train_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that every source reaches its target number of words."""
    copies = mixing.mix_sources(docs, SOURCE_WEIGHTS).filter("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids): token ids of every document of the mix."""
    return wordbpe.encode_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    workdir = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{workdir}/{name}")
    return docs
