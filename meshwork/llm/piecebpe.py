"""SentencePiece byte-pair encoding by vectorised merge rounds, and decoding.

The library merges, again and again, the adjacent pair whose joined piece scores best, the leftmost
one on a tie.  No piece spans the start of a new word, so words are independent and equal words are
encoded alike.  A task gathers the words it hasn't met yet and merges all of them together: their
symbols lie in one flat array, every round finds the best pair rank of each word, merges its
occurrences from the left, and compacts the array, until no pair is left to merge.

Nothing is shared between tasks but the model, so the work needs no shuffle and a lost task is
simply run again.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
ID = np.dtype("<u4")

# Rows handled at a time within an Arrow batch, and words a task remembers.
SLICE_ROWS = 256
CACHE_WORDS = 400_000
# Words that still merge after this many rounds are very long; each is finished with a heap.
MAX_ROUNDS = 100

NO_PAIR = np.iinfo(np.int32).max
# Characters outside the vocabulary are symbols from here on; they never merge.
OUTSIDE = 1 << 24

_WORDS = re.compile(r" *[^ ]+| +")


def split_words(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it but for the first, which every word
    has.  Spaces at the end form a word of their own."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _WORDS.findall(" " + text)]
    return text.split(" ")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class PieceModel:
    """Vocabulary of a SentencePiece BPE model, laid out for merging many words at once.

    Models must be of the common kind that keeps the text as it is, marks the start of the text by
    a space and spells unknown characters in bytes; others are refused.
    """

    def __init__(self, serialized: bytes):
        settings = sentencepiece_model_pb2.ModelProto()
        settings.ParseFromString(serialized)
        normalizer = settings.normalizer_spec
        plain = normalizer.add_dummy_prefix and not normalizer.remove_extra_whitespaces
        if normalizer.precompiled_charsmap or not plain or not settings.trainer_spec.byte_fallback:
            raise ValueError("only models that keep the text unchanged and fall back to bytes are supported")
        vocabulary = SentencePieceProcessor(model_proto=serialized)
        ids = range(vocabulary.get_piece_size())
        if any(map(vocabulary.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        texts = [vocabulary.id_to_piece(i) for i in ids]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) for i in ids]
        normal = {texts[i]: i for i in ids if not special[i]}
        if any(a != SPACE and b == SPACE for text in normal for a, b in zip(text, text[1:])):
            raise ValueError("models with pieces that span words are not supported")
        if any(char not in normal for text in normal for char in text):
            raise ValueError("models whose characters are not all pieces are not supported")
        self.byte_ids = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)], ID)
        self.surfaces = [self._surface(vocabulary, i) for i in ids]
        self.controls = set(filter(vocabulary.is_control, ids))
        self.spaced = {i for text, i in normal.items() if text[0] == SPACE}
        self._index_pairs(normal, [vocabulary.get_score(i) for i in ids])

    @staticmethod
    def _surface(vocabulary: SentencePieceProcessor, i: int) -> bytes:
        """The bytes that an id stands for when decoded."""
        piece = vocabulary.id_to_piece(i)
        if vocabulary.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if vocabulary.is_unknown(i):
            return " ⁇ ".encode()
        return piece.replace(SPACE, " ").encode()

    def _index_pairs(self, normal: dict[str, int], scores: list[float]) -> None:
        """Ranks of the pieces, the pairs that form them, and which pieces must merge alone.

        All occurrences of a word's best pair may merge at once if no better or equal pair can
        arise next to the new piece, which holds when every longer piece that begins or ends with
        it ranks behind it.
        """
        order = np.unique([-scores[i] for i in normal.values()])
        self.rank = np.full(len(scores) + 1, NO_PAIR, np.int32)
        self.rank[list(normal.values())] = np.searchsorted(order, [-scores[i] for i in normal.values()])
        self.alone = np.zeros(len(scores) + 1, bool)
        pairs = {}
        for text, piece in normal.items():
            for cut in range(1, len(text)):
                left, right = normal.get(text[:cut]), normal.get(text[cut:])
                for part in (left, right):
                    if part is not None and self.rank[part] >= self.rank[piece]:
                        self.alone[part] = True
                if left is not None and right is not None:
                    pairs[left << 32 | right] = piece
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[key] for key in sorted(pairs)], np.int32)
        self.chars = np.arange(OUTSIDE, OUTSIDE + 0x110000, dtype=np.int32)
        single = {ord(text): i for text, i in normal.items() if len(text) == 1}
        self.chars[list(single)] = list(single.values())

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms; the last index of ``rank`` where none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_pieces[at], len(self.rank) - 1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of every word, each standing behind a space."""
        if not words:
            return []
        spelled = [SPACE + word.replace(" ", SPACE) for word in words]
        codes = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled)))
        symbols, places = self._merge(self.chars[codes], ends)
        ids, widths = self._spell_outside(symbols)
        cuts = np.concatenate([[0], np.cumsum(widths)])[np.searchsorted(places, ends)] * ID.itemsize
        data = ids.tobytes()
        return [data[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist())]

    def _merge(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words, given as one array of symbols with the end of each word; returns the
        remaining symbols and the position of each one's first character."""
        merged = symbols.copy()
        begins = np.zeros(len(symbols), bool)
        places = np.arange(len(symbols))
        starts = np.concatenate([[0], ends[:-1]])
        pieces = np.full(len(symbols), len(self.rank) - 1, np.int32)
        inner = np.ones(len(symbols), bool)
        inner[ends - 1] = False
        inner = np.flatnonzero(inner)
        pieces[inner] = self.joined(symbols[inner], symbols[inner + 1])
        for _ in range(MAX_ROUNDS):
            ranks = self.rank[pieces]
            best = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(starts, append=len(symbols))
            # Words without a pair left are done: put their symbols back and drop them.
            live = best < NO_PAIR
            if not live.all():
                keep = np.repeat(live, lengths)
                merged[places[~keep]] = symbols[~keep]
                begins[places[~keep]] = True
                symbols, places, pieces, ranks = symbols[keep], places[keep], pieces[keep], ranks[keep]
                best, lengths = best[live], lengths[live]
                starts = np.cumsum(lengths) - lengths
            if not len(symbols):
                break
            hits = np.flatnonzero(ranks == np.repeat(best, lengths))
            word = np.searchsorted(starts, hits, side="right") - 1
            first = np.diff(word, prepend=-1) > 0
            # In a row of overlapping pairs every other one merges, counted from the left.
            order = np.arange(len(hits))
            row_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, order, 0))
            ahead = (order - row_start) % 2 == 0
            # A word in which some best pair must merge alone merges its leftmost pair only.
            cautious = np.zeros(len(starts), bool)
            cautious[word[self.alone[pieces[hits]]]] = True
            chosen = first | (ahead & ~cautious[word])
            hits, word = hits[chosen], word[chosen]
            symbols[hits] = pieces[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            last = np.zeros(len(symbols) + 1, bool)
            last[starts] = last[-1] = True
            ends_word = last[np.minimum(hits + 2, len(symbols))]
            lengths = lengths - np.bincount(word, minlength=len(starts))
            now = hits - np.arange(len(hits))
            symbols, places, pieces = symbols[keep], places[keep], pieces[keep]
            starts = np.cumsum(lengths) - lengths
            pieces[now[ends_word]] = len(self.rank) - 1
            open_end = now[~ends_word]
            before = now[~np.isin(now, starts, assume_unique=True)] - 1
            changed = np.concatenate([open_end, before])
            pieces[changed] = self.joined(symbols[changed], symbols[changed + 1])
        for start, length in zip(starts.tolist(), np.diff(starts, append=len(symbols)).tolist()):
            if length:
                kept, at = self._merge_long(symbols[start : start + length].tolist())
                where = places[start + np.array(at)]
                merged[where], begins[where] = kept, True
        places = np.flatnonzero(begins)
        return merged[places], places

    def _merge_long(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Finish one long word, taking the best pair from a heap; (symbols, their positions)."""
        none = len(self.rank) - 1
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        array = np.array(symbols)
        pieces = [*self.joined(array[:-1], array[1:]).tolist(), none]
        heap = [(int(self.rank[p]), i, p) for i, p in enumerate(pieces) if p != none]
        heapq.heapify(heap)
        while heap:
            _, i, piece = heapq.heappop(heap)
            if pieces[i] != piece or symbols[i] < 0:
                continue
            gone = after[i]
            symbols[i], symbols[gone] = piece, -1
            after[i] = after[gone]
            if after[i] < len(symbols):
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0:
                    right = after[at]
                    joined = self.pairs.get(symbols[at] << 32 | symbols[right], none) if right < len(symbols) else none
                    pieces[at] = joined
                    if joined != none:
                        heapq.heappush(heap, (int(self.rank[joined]), at, joined))
        left = [i for i, s in enumerate(symbols) if s >= 0]
        return [symbols[i] for i in left], left

    @cached_property
    def pairs(self) -> dict[int, int]:
        """The piece that each pair of symbols forms, for looking up one at a time."""
        return dict(zip(self.pair_keys.tolist(), self.pair_pieces.tolist()))

    def _spell_outside(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols, with characters that are no piece as their bytes; and how many ids
        each symbol takes."""
        widths = np.ones(len(symbols), np.int64)
        outside = symbols >= OUTSIDE
        if not outside.any():
            return symbols.astype(ID), widths
        codes = symbols[outside] - OUTSIDE
        widths[outside] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(symbols, widths).astype(ID)
        spelled = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(outside, widths)] = self.byte_ids[spelled]
        return ids, widths

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, without the space that marks its start; bytes that form no character
        become U+FFFD each."""
        parts = [ids.tolist()]
        if not self.controls.isdisjoint(parts[0]):  # they have no text, but end a run of bytes
            grouped = groupby(parts[0], self.controls.__contains__)
            parts = [list(part) for is_control, part in grouped if not is_control]
        data = [b"".join(map(self.surfaces.__getitem__, part)) for part in parts]
        if parts and parts[0] and parts[0][0] in self.spaced:
            data[0] = data[0][1:]
        return "".join(part.decode("utf-8", "replace_each_byte") for part in data)


@lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """The model of a serialized definition, built once in each Python process."""
    return PieceModel(serialized)


class PieceEncoder:
    """Encodes texts in a task and remembers the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text."""
        split = [split_words(text.replace(SPACE, " ")) for text in texts]
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        known = self.words
        missing = list({word for words in split for word in words} - known.keys())
        known.update(zip(missing, self.model.encode_words(missing)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), ID) for words in split]


def map_encoded(
    documents: DataFrame,
    serialized: bytes,
    function: Callable[[PieceModel, pa.Array, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Encode every whole text of ``documents`` (doc_id, text) and hand (model, doc_ids, ids per
    text) to ``function`` in the same task, some rows at a time.

    NULL texts encode as empty, rows that repeat a doc_id are encoded each on its own, other
    columns are ignored, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(serialized)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(load_model(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                yield function(encoder.model, part.column("doc_id"), encoder.encode(texts))

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(documents: DataFrame, serialized: bytes) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, handled as in :func:`map_encoded`."""

    def rows(_: PieceModel, doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "ids": pa.array(ids, pa.list_(pa.int32()))})

    return map_encoded(documents, serialized, rows, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, serialized: bytes) -> DataFrame:
    """(doc_id, text): the text of each row's ``ids``; NULL ids decode as empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(serialized)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            texts = [model.decode(np.array(ids or [], ID)) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
