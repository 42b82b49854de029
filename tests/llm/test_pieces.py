"""SentencePiece encoding and decoding against the library itself."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from meshwork.llm import piecebpe

with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    SERIALIZED = file.read()

ODD_TEXTS = [
    "", " ", "  ", "a  b   c ", " a", "▁▁x▁ ", "\n\n\t\t  x", "\0", "a\0b", " " * 3000, "a" * 3000,
    "ab" * 2000, "日本語のテキスト" * 200, "🙂é́" * 50, "<s></s><unk><0x41>", "x" * 50 + " " + "x" * 51,
    "".join(random.Random(7).choices("abcdefghij", k=20_000)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=SERIALIZED)


@pytest.fixture(scope="module")
def encoder():
    return piecebpe.PieceEncoder(piecebpe.load_model(SERIALIZED))


def test_odd_texts_encode_like_the_library(library, encoder):
    assert [ids.tolist() for ids in encoder.encode(ODD_TEXTS)] == library.encode(ODD_TEXTS)


def test_random_texts_encode_like_the_library(library, encoder):
    chance = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    texts = ["".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(3000)]
    texts += ["".join(chance.choices("ab cd  ▁e\n.,12é日🙂", k=chance.randrange(60))) for _ in range(3000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_any_ids_decode_like_the_library(library, encoder):
    chance = random.Random(5)
    for _ in range(5000):
        ids = [chance.choice([chance.randrange(300), chance.randrange(32_000)]) for _ in range(chance.randrange(9))]
        assert encoder.model.decode(np.array(ids, piecebpe.ID)) == library.decode(ids)


def test_tables_round_trip(spark, library):
    texts = [None, *ODD_TEXTS, "again", "again"]
    rows = [(min(i, len(texts) - 2), text, "extra") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = piecebpe.encode_documents(documents, SERIALIZED)
    found = sorted((row["doc_id"], row["ids"]) for row in encoded.collect())
    assert found == sorted((i, library.encode(text or "")) for i, text, _ in rows)
    decoded = piecebpe.decode_documents(encoded, SERIALIZED)
    assert sorted(map(tuple, decoded.collect())) == sorted((i, (t or "").replace("▁", " ")) for i, t, _ in rows)
    assert piecebpe.encode_documents(documents.limit(0), SERIALIZED).collect() == []


def test_other_kinds_of_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(SERIALIZED)
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="unchanged"):
        piecebpe.PieceModel(model.SerializeToString())
