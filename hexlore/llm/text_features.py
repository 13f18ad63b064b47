"""Numeric features of a text's form, for models that judge quality.

They read only the text: character classes, word lengths, repetition and line
shape. Each is a share or a mean, so long and short texts are comparable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = {
    "symbols": b"#*$%&<>^~=@_+\\/",
    "bars": b"|",
    "exclamations": b"!?",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "brackets": b"()[]{}\"'",
    "spaces": b" \t\n\v\f\r",
}
NAMES = ("log_words", "mean_word", "distinct_words", "short_words", "long_words", "repeated_neighbours",
         "distinct_lines", "log_line_words", *CLASSES)


def features(text: bytes) -> list[float]:
    """Features of one text, in the order of ``NAMES``; an empty text has all zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(NAMES)
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, n)
    return [
        float(np.log(n)), float(lengths.mean()), len(set(words)) / n ** 0.8,
        float((lengths <= 2).mean()), float((lengths > 14).mean()), float((hashes[1:] == hashes[:-1]).sum() / n),
        len(set(lines)) / len(lines), float(np.log(n / len(lines))),
        *((size - len(text.translate(None, members))) / size for members in CLASSES.values()),
    ]


def text_features(text: Column) -> Column:
    """An array of the features of each text; NULL counts as empty."""

    @F.arrow_udf("array<float>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(value.as_py() or b"") for value in batch], pa.list_(pa.float32()))

    return extract.asNondeterministic()(text.cast("binary"))
