"""Token ids as compressed files: an adaptive range coder in independent, checksummed blocks.

A file row ("segment") holds the ids of consecutive whole documents.  Its ids are cut into blocks;
every block starts with a fresh model, so blocks can be coded side by side, which is how NumPy codes
hundreds of them at once, one id of each per step.  A short segment gets shorter blocks rather than
fewer, so that its steps stay few (see :func:`block_length`).

Three predictions drive the coder.  Orders 2 and 1 remember which id followed the last two ids,
or the last one, the previous time; whether such a guess is right is coded as a bit whose
probability is mixed, by learned weights, from two adaptive estimates (how reliable each order's
guess has been).  Order 1 is not asked when it makes the same guess.  When the guesses fail, the id is coded by order 0, its share in the segment.
All model arithmetic is in integers, so any machine decodes what another one wrote.

Segments are stored as Parquet rows: Spark commits the files, and any store Spark can write works.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.llm.wordbpe import WordEncoder, word_table

BLOCK_IDS = (512, 4096)
BLOCKS = 1024
SEGMENT_IDS = 1 << 22
SHARE_BITS = 18
HIT_BITS = 12

_TOP, _BOTTOM, _UNIT = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


def _curves() -> tuple[np.ndarray, np.ndarray]:
    """Integer logit of a 12-bit probability (in 1/256) and its inverse."""
    p = (np.arange(1 << HIT_BITS) + 0.5) / (1 << HIT_BITS)
    stretch = np.round(np.log(p / (1 - p)) * 256).astype(np.int64)
    x = np.arange(-2047, 2048) / 256
    squash = np.clip(np.round((1 << HIT_BITS) / (1 + np.exp(-x))), 32, (1 << HIT_BITS) - 32).astype(np.int64)
    return stretch, squash


_STRETCH, _SQUASH = _curves()


class Coder:
    """A carry-free range coder per block; ``data`` is None when encoding."""

    def __init__(self, blocks: int, steps: int, data: np.ndarray | None = None):
        self.low = np.zeros(blocks, np.uint64)
        self.range = np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
        self.place = np.zeros(blocks, np.int64)
        self.decoding = data is not None
        self.data = data if self.decoding else np.zeros((blocks, 3 * steps + 8), np.uint16)
        self.code = np.zeros(blocks, np.uint64)
        if self.decoding:
            for _ in range(4):
                self.code = self.code << _UNIT | self.data[np.arange(blocks), self.place]
                self.place += 1

    def target(self, at: np.ndarray, bits: int) -> np.ndarray:
        """Where the next symbol of the blocks ``at`` lies on a scale of ``bits`` bits."""
        share = self.range[at] >> np.uint64(bits)
        return np.minimum((self.code[at] - self.low[at]) // share, (1 << bits) - 1).astype(np.int64)

    def step(self, at: np.ndarray, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        """Narrow the blocks ``at`` to ``size`` parts from ``start`` of ``2**bits``."""
        share = self.range[at] >> np.uint64(bits)
        low = self.low[at] + start.astype(np.uint64) * share
        width = size.astype(np.uint64) * share
        self.low[at], self.range[at] = low, width
        while True:
            same = (low ^ (low + width)) < _TOP
            move = same | (width < _BOTTOM)
            if not move.any():
                return
            at, low, width, same = at[move], low[move], width[move], same[move]
            width = np.where(same, width, (~low + np.uint64(1)) & (_BOTTOM - np.uint64(1)))
            place = self.place[at]
            if self.decoding:
                self.code[at] = self.code[at] << _UNIT | self.data[at, place]
            else:
                self.data[at, place] = low >> _TOP_SHIFT
            self.place[at] = place + 1
            low, width = low << _UNIT, width << _UNIT
            self.low[at], self.range[at] = low, width


_TOP_SHIFT = np.uint64(48)


class Guesser:
    """Order-2 and order-1 guesses of the next id, and how likely each is to be right."""

    def __init__(self, blocks: int, steps: int):
        self.rows = np.arange(blocks)
        self.mask = (1 << steps.bit_length()) - 1
        self.next = [np.zeros((blocks, self.mask + 1), np.int32) for _ in range(2)]
        self.trust = [np.zeros((blocks, self.mask + 1), np.int8) for _ in range(2)]
        # Estimates per order: by the guess's own record, and by that of the other order.
        self.hits = np.full((2, 2, blocks, 8), 1 << (HIT_BITS - 2), np.int64)
        self.weights = np.full((2, 2, blocks), 1 << 15, np.int64)
        self.before = np.zeros((2, blocks), np.int64)

    def look(self) -> None:
        last, older = self.before
        self.slots = [(last * 40503 + older * 30011 >> 3) & self.mask, (last * 40503 >> 3) & self.mask]
        self.guess = [self.next[i][self.rows, self.slots[i]] for i in range(2)]
        self.record = [self.trust[i][self.rows, self.slots[i]] for i in range(2)]

    def chance(self, order: int, at: np.ndarray) -> np.ndarray:
        """Probability, in 1/2**HIT_BITS, that the order's guess is right."""
        seen = [self.record[order][at], self.record[1 - order][at]]
        self.estimates = [self.hits[order, k, at, seen[k]] for k in range(2)]
        self.inputs = [_STRETCH[e] for e in self.estimates]
        self.seen = seen
        mixed = sum(self.weights[order, k, at] * self.inputs[k] for k in range(2)) >> 16
        self.mixed = _SQUASH[np.clip(mixed, -2047, 2047) + 2047]
        return self.mixed

    def learn(self, order: int, at: np.ndarray, right: np.ndarray) -> None:
        """Adapt the estimates and weights used by the last :meth:`chance`."""
        goal = right.astype(np.int64) << HIT_BITS
        error = goal - self.mixed
        for k in range(2):
            move = (np.minimum(goal, (1 << HIT_BITS) - 1) - self.estimates[k]) >> 4
            self.hits[order, k, at, self.seen[k]] = self.estimates[k] + move
            self.weights[order, k, at] += self.inputs[k] * error >> 10

    def remember(self, ids: np.ndarray) -> None:
        for i in range(2):
            right = self.guess[i] == ids
            self.next[i][self.rows, self.slots[i]] = ids
            self.trust[i][self.rows, self.slots[i]] = np.where(right, np.minimum(self.record[i] + 1, 7), 0)
        self.before = np.stack([ids, self.before[0]])


def _shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**SHARE_BITS, at least one each."""
    whole = 1 << SHARE_BITS
    shares = np.maximum(1, counts * (whole - len(counts)) // counts.sum())
    shares[np.argmax(shares)] += whole - shares.sum()
    return shares


def block_length(n: int) -> int:
    """Ids per block of a segment of ``n`` ids: about ``BLOCKS`` blocks, within ``BLOCK_IDS``."""
    return min(max(-(-n // BLOCKS), BLOCK_IDS[0]), BLOCK_IDS[1])


def _run(coder: Coder, known: np.ndarray, shares: np.ndarray, steps: int, ids: np.ndarray | None) -> np.ndarray:
    """Code ``steps`` ids of every block: those of ``ids`` (as places in ``known``), or read."""
    blocks = len(coder.low)
    guesser, every = Guesser(blocks, steps), np.arange(blocks)
    ends = np.cumsum(shares)
    starts = ends - shares
    place_of = np.repeat(np.arange(len(known)), shares) if ids is None else None
    result = np.zeros((blocks, steps), np.int64) if ids is None else ids
    for step in range(steps):
        guesser.look()
        value = result[:, step]
        differ = guesser.guess[0] != guesser.guess[1]
        at, unknown = every, np.ones(blocks, bool)
        for order in range(2):
            chance = guesser.chance(order, at)
            if ids is None:
                right = coder.target(at, HIT_BITS) < chance
                value[at[right]] = guesser.guess[order][at[right]]
            else:
                right = value[at] == guesser.guess[order][at]
            size = np.where(right, chance, (1 << HIT_BITS) - chance)
            coder.step(at, np.where(right, 0, chance), size, HIT_BITS)
            guesser.learn(order, at, right)
            unknown[at[right]] = False
            at = np.flatnonzero(unknown & differ)
        at = np.flatnonzero(unknown)
        if len(at):
            if ids is None:
                value[at] = place_of[coder.target(at, SHARE_BITS)]
            coder.step(at, starts[value[at]], shares[value[at]], SHARE_BITS)
        guesser.remember(value)
    return result


def encode_segment(ids: np.ndarray) -> bytes:
    """Compress ids: header (known ids and counts), block sizes, checksums and block data."""
    known, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    steps = min(block_length(len(ids)), len(ids))
    blocks = -(-len(ids) // steps)
    padded = np.zeros(blocks * steps, np.int64)
    padded[: len(ids)] = at
    coder = Coder(blocks, steps)
    _run(coder, known, _shares(counts), steps, padded.reshape(blocks, steps))
    for _ in range(4):
        coder.data[np.arange(blocks), coder.place] = coder.low >> _TOP_SHIFT
        coder.low <<= _UNIT
        coder.place += 1
    data = [coder.data[i, :n].astype("<u2").tobytes() for i, n in enumerate(coder.place)]
    header = zlib.compress(known.astype("<u4").tobytes() + counts.astype("<u4").tobytes())
    sums = np.array([zlib.crc32(d) for d in data], "<u4")
    sizes = np.array([len(ids), len(header), blocks], "<u8")
    return b"".join([sizes.tobytes(), header, coder.place.astype("<u4").tobytes(), sums.tobytes(), *data])


def decode_segment(data: bytes) -> np.ndarray:
    """Ids of :func:`encode_segment`; raises ValueError when a block's checksum is wrong."""
    n, header_size, blocks = (int(x) for x in np.frombuffer(data, "<u8", 3))
    header = np.frombuffer(zlib.decompress(data[24 : 24 + header_size]), "<u4").astype(np.int64)
    known, counts = header[: len(header) // 2], header[len(header) // 2 :]
    places = np.frombuffer(data, "<u4", blocks, 24 + header_size).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, 24 + header_size + 4 * blocks)
    units = np.zeros((blocks, int(places.max()) + 8), np.uint64)
    at = 24 + header_size + 8 * blocks
    for i, size in enumerate(places.tolist()):
        block = data[at : at + 2 * size]
        if zlib.crc32(block) != sums[i]:
            raise ValueError(f"checksum of block {i} does not match")
        units[i, :size] = np.frombuffer(block, "<u2")
        at += 2 * size
    steps = min(block_length(n), n)
    found = _run(Coder(blocks, steps, units), known, _shares(counts), steps, None)
    return known[found.ravel()[:n]]


SEGMENTS = "part int, segment int, doc_ids binary, lengths binary, n_ids long, data binary"


def write_tokens(documents: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending
    ``doc_id`` order.  NULL texts are empty; an empty table writes an empty file set."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, word_table(documents, definition)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*shared.value)
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, held), "<i8", len(held))
            ids = np.concatenate(held)
            row = [part, segment, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), len(ids), encode_segment(ids)]
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            names = ["part", "segment", "doc_ids", "lengths", "n_ids", "data"]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                encoded = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, held, size, segment = [], [], 0, segment + 1
        if held:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SEGMENTS).write.parquet(path)


def read_tokens(
    spark: SparkSession, path: str, function: Callable[[np.ndarray], int], kind: str = "long"
) -> DataFrame:
    """(doc_id, start, n_tokens, value): each document's place in the id stream and ``function``
    of its ids."""
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_segment(row["data"])
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                yield pa.record_batch(
                    {
                        "part": pa.array([row["part"]] * len(lengths), pa.int32()),
                        "segment": pa.array([row["segment"]] * len(lengths), pa.int32()),
                        "doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                        "inside": pa.array(ends - lengths),
                        "n_tokens": pa.array(lengths),
                        "value": pa.array([function(ids[e - n : e]) for e, n in zip(ends, lengths)]),
                    }
                )

    schema = f"part int, segment int, doc_id long, inside long, n_tokens long, value {kind}"
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per segment of millions of ids.
    starts = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    return segments.mapInArrow(unpack, schema).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "value"
    )
