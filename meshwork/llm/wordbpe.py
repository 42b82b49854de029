"""Byte-pair encoding through a table of distinct words, and decoding through the id table.

Byte-pair merges never cross the white space before a word, so a text's ids are its words' ids in
order.  Corpora repeat their words: the frequent ones are counted in Spark, encoded once each, and
sent to every task as a table; texts are then encoded by looking words up and joining their ids by
position.  Words outside the table are encoded where they occur, once per task.

The table holds the most frequent words, at most ``TABLE_WORDS`` of at most ``TABLE_WORD_CHARS``
characters, so its size is bounded whatever the corpus.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TABLE_WORDS = 300_000
TABLE_WORD_CHARS = 64
# Rows handled at a time within an Arrow batch, and words a task remembers besides the table.
SLICE_ROWS = 256
CACHE_WORDS = 100_000

# Ids are kept as packed 32-bit integers, which join by position as plain bytes.
ID = np.dtype("<u4")

_INNER_SPACE = regex.compile(r" (?=\S)")
_OTHER_SPACE = regex.compile(r" (?!\S)")


def split_words(text: str) -> list[str]:
    """``text`` cut at every space that stands before a visible character (the space is dropped).

    All parts but the first are words that follow a space; other white space stays inside the
    part it belongs to.
    """
    return _INNER_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """Tokenizer from its JSON definition, without truncation or padding, in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Packed ids of words that follow a space, encoded as one text and cut at the words."""
    packed: list[bytes] = []
    for at in range(0, len(words), 1 << 14):
        part = [" " + w for w in words[at : at + (1 << 14)]]
        encoded = tokenizer.encode("".join(part), add_special_tokens=False)
        ids = np.array(encoded.ids, ID)
        begins = np.array([o[0] for o in encoded.offsets], np.int64)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
        cuts = [0, *(np.searchsorted(begins, ends) * ID.itemsize).tolist()]
        data = ids.tobytes()
        packed += [data[i:j] for i, j in zip(cuts, cuts[1:])]
    return packed


class WordEncoder:
    """Encodes texts word by word in a task, from the shared table or a cache of its own."""

    def __init__(self, definition: str, table: dict[str, bytes]):
        self.tokenizer = load_tokenizer(definition)
        self.table = table
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, equal to encoding it whole without special tokens."""
        split = [split_words(t) for t in texts]
        table, cache = self.table, self.cache
        if len(cache) > CACHE_WORDS:
            cache.clear()
        missing = list({w for words in split for w in words[1:] if w not in table and w not in cache})
        cache.update(zip(missing, pack_words(self.tokenizer, missing)))
        firsts = self.tokenizer.encode_batch([words[0] for words in split], add_special_tokens=False)
        encoded = []
        for first, words in zip(firsts, split):
            parts = [table[w] if w in table else cache[w] for w in words[1:]]
            encoded.append(np.frombuffer(np.array(first.ids, ID).tobytes() + b"".join(parts), ID))
        return encoded


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial word counts, flushed before they outgrow the task."""
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        kept = {w: n for w, n in counts.items() if n > 1 and len(w) <= TABLE_WORD_CHARS}
        counts.clear()
        return pa.record_batch(
            {"word": pa.array(list(kept), pa.string()), "n": pa.array(list(kept.values()), pa.int64())}
        )

    for batch in batches:
        for value in batch.column(0):
            counts.update(split_words(value.as_py() or "")[1:])
            if len(counts) > 4 * CACHE_WORDS:
                yield flush()
    yield flush()


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``: at most ``most``, cut between size classes
    (each a tenth of an octave wide)."""
    size_class = F.floor(F.log2("n") * 10)
    classes = counts.groupBy(size_class.alias("c")).count().orderBy(F.desc("c")).collect()
    total, lowest = 0, float("inf")
    for row in classes:
        total += row["count"]
        if total > most:
            break
        lowest = row["c"]
    return counts.filter(size_class >= lowest)


def word_table(documents: DataFrame, definition: str) -> dict[str, bytes]:
    """Packed ids of the frequent words of ``documents.text``, each encoded once in Spark.

    Words that a task has seen only once are not counted: the table affects speed, never ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            ids = pack_words(tokenizer, batch.column("word").to_pylist())
            yield pa.record_batch({"word": batch.column("word"), "ids": pa.array(ids, pa.binary())})

    counts = (
        documents.select("text")
        .mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    try:
        frequent = most_frequent(counts, TABLE_WORDS).select("word")
        encoded = frequent.mapInArrow(encode, "word string, ids binary").toArrow()
    finally:
        counts.unpersist()
    return dict(zip(encoded.column("word").to_pylist(), encoded.column("ids").to_pylist()))


def byte_pieces(definition: str) -> list[bytes]:
    """The bytes each id stands for, in a byte-level vocabulary.

    Such vocabularies write bytes as printable characters: those that are printable in Latin-1
    stand for themselves and the others follow from U+0100 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokenizer = load_tokenizer(definition)
    pieces = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        pieces[i] = bytes(spelled[c] for c in token) if all(c in spelled for c in token) else token.encode()
    return pieces


def decode_ids(ids: np.ndarray, pieces: list[bytes]) -> str:
    """Text of ``ids``; bytes that form no character become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def map_encoded(
    documents: DataFrame,
    definition: str,
    function: Callable[[pa.Array, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Encode every whole text of ``documents`` and hand (doc_ids, ids per text) to ``function``
    in the same task, some rows at a time.  NULL texts encode as empty."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, word_table(documents, definition)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield function(part.column("doc_id"), encoder.encode(texts))

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text."""

    def rows(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "ids": pa.array(ids, pa.list_(pa.int32()))})

    return map_encoded(documents, definition, rows, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, text): the text of each row's ``ids``; NULL ids decode as empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(byte_pieces(definition))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(np.array(i.as_py() or [], ID), shared.value) for i in batch.column("ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
