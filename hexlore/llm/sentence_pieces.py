"""SentencePiece encoding and decoding of whole texts, word by word.

Pieces of the supported models hold white-space markers only at their start,
so they cannot cross into the next marked word. Each distinct marked word is
segmented once per worker, and the ids are joined back by position; see
``hexlore.llm.chunk_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexlore.llm.chunk_ids import piece_ids

BATCH_IDS = 1 << 20
ENCODED = "doc_id bigint, ids array<int>, decoded string"


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Returns every document's ``ids``, ending with the model's end id, and the text they decode to.

    A NULL or empty text gives the end id alone and decodes to an empty text.
    Equal rows give equal rows. Columns besides ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_ids(model)
        end = np.array([table.processor.eos_id()], np.int32)

        def encoded(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([x.size for x in ids])]).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                doc_ids, pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                pa.array([table.processor.decode(x.tolist()) for x in ids], pa.string()),
            ], ["doc_id", "ids", "decoded"])

        for batch in batches:
            first, size, ids = 0, 0, []
            for own in table.encode(batch.column(1)):
                ids.append(np.append(own, end).astype(np.int32))
                size += own.size
                if size >= BATCH_IDS:
                    yield encoded(batch.column(0).slice(first, len(ids)), ids)
                    first, size, ids = first + len(ids), 0, []
            if ids:
                yield encoded(batch.column(0).slice(first), ids)

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED)
