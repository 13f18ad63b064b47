"""Corpus token ids in compact files: patched frame-of-reference blocks.

Documents are laid out in ascending id order, each followed by an end id. The
ids are cut into blocks of ``BLOCK`` values. A block keeps its minimum and
packs the differences at the bit width that covers ``PERCENTILE`` percent of
them; the larger ones are outliers, stored whole in an exception list that
patches the block when it is read.

A file is a Parquet file whose rows are segments of whole documents. A segment
holds its documents' ids and lengths, the packed blocks, and the word at which
each block starts, so that a reader can unpack one block without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexlore.llm.chunk_ids import bpe_ids

BLOCK = 512
PERCENTILE = 90
SEGMENT_IDS = 1 << 19

SEGMENTS = ("shard int, segment int, doc_ids array<bigint>, lengths array<bigint>, first_id bigint, n_ids bigint, "
            "minimums binary, widths binary, block_starts binary, words binary, "
            "exception_places binary, exception_values binary")
DOCUMENTS = "doc_id bigint, shard int, start bigint, ids binary"


def _bit_steps(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 64 values packed at a width: its place, first word and shift in that word."""
    for place in range(64):
        yield place, *divmod(place * width, 64)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Packs rows of a multiple of 64 unsigned values, ``width`` bits each, into 64-bit words."""
    groups = values.reshape(len(values), -1, 64)
    words = np.zeros((*groups.shape[:2], width), np.uint64)
    for place, word, shift in _bit_steps(width):
        words[..., word] |= groups[..., place] << np.uint64(shift)
        if shift + width > 64:
            words[..., word + 1] |= groups[..., place] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """Reverses ``pack_bits``."""
    groups = words.reshape(len(words), -1, width)
    values = np.empty((*groups.shape[:2], 64), np.uint64)
    for place, word, shift in _bit_steps(width):
        value = groups[..., word] >> np.uint64(shift)
        if shift + width > 64:
            value |= groups[..., word + 1] << np.uint64(64 - shift)
        values[..., place] = value & np.uint64((1 << width) - 1)
    return values.reshape(len(words), -1)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Packs a run of unsigned 32-bit ids into patched frame-of-reference blocks."""
    blocks = np.full(-(-ids.size // BLOCK) * BLOCK, ids[-1] if ids.size else 0, np.uint64)
    blocks[:ids.size] = ids
    blocks = blocks.reshape(-1, BLOCK)
    minimums = blocks.min(axis=1, initial=np.iinfo(np.uint32).max)
    blocks -= minimums[:, None]
    covered = int(np.ceil(BLOCK * PERCENTILE / 100)) - 1
    widths = np.frexp(np.partition(blocks, covered, axis=1)[:, covered].astype(np.float64))[1].astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 64))])
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        places = starts[rows][:, None] + np.arange(width * (BLOCK // 64))
        words[places] = pack_bits(blocks[rows] & np.uint64((1 << width) - 1), width)
    outliers = np.flatnonzero(blocks >> widths.astype(np.uint64)[:, None])
    return {
        "minimums": minimums.astype("<u4").tobytes(), "widths": widths.tobytes(),
        "block_starts": starts[:-1].astype("<u4").tobytes(), "words": words.astype("<u8").tobytes(),
        "exception_places": outliers.astype("<u4").tobytes(), "exception_values": blocks.ravel()[outliers].astype("<u4").tobytes(),
    }


def unpack_ids(packed: dict[str, bytes], n_ids: int) -> np.ndarray:
    """Reverses ``pack_ids``."""
    read = {name: np.frombuffer(packed[name], kind) for name, kind in
            {"minimums": "<u4", "widths": "u1", "block_starts": "<u4", "words": "<u8",
             "exception_places": "<u4", "exception_values": "<u4"}.items()}
    widths, starts = read["widths"], read["block_starts"].astype(np.int64)
    blocks = np.zeros((widths.size, BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        places = starts[rows][:, None] + np.arange(width * (BLOCK // 64))
        blocks[rows] = unpack_bits(read["words"][places], width)
    blocks.ravel()[read["exception_places"]] = read["exception_values"]
    blocks += read["minimums"].astype(np.uint64)[:, None]
    return blocks.ravel()[:n_ids].astype("<u4")


def write_token_files(documents: DataFrame, tokenizer: bytes, path: str, end_id: int) -> None:
    """Encodes whole texts and writes their ids under a new folder, in ascending ``doc_id`` order.

    Rows with equal or NULL ``doc_id`` are all kept, ordered by text; NULL ids
    come first. A NULL or empty text gives the end id alone. Other columns are
    ignored. An empty table gives files without segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe_ids(tokenizer).encode
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            values = {"shard": shard, "segment": segment, "doc_ids": doc_ids, "lengths": [part.size for part in parts],
                      "first_id": first, "n_ids": ids.size, **pack_ids(ids)}
            return pa.RecordBatch.from_pylist([values], schema=SEGMENTS_ARROW)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids = np.append(ids.astype(np.uint32), np.uint32(end_id))
                doc_ids.append(doc_id)
                parts.append(ids)
                size += ids.size
                if size >= SEGMENT_IDS:
                    yield row()
                    segment, first = segment + 1, first + size
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield row()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


SEGMENTS_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("first_id", pa.int64()), ("n_ids", pa.int64()),
    *((name, pa.binary()) for name in ("minimums", "widths", "block_starts", "words", "exception_places", "exception_values")),
])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row, row["n_ids"]).tobytes()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "shard": pa.array([row["shard"]] * ends.size, pa.int32()),
                "start": pa.array(starts + row["first_id"]),
                "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads every document back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # One row per written file, so this window and broadcast stay small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    return (segments.mapInArrow(_documents, DOCUMENTS).join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "ids"))
