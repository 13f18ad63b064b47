"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Word runs of several lengths are compared by rolling hashes in NumPy. Each
measure is the share of a text's word characters that lie inside runs, or
lines, found at least twice in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
BASE = np.int64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class RepetitionRules:
    """Texts beyond any of these are rejected.

    ``run_shares`` gives, per run length in words, the largest share of word
    characters inside repeated runs. Runs of five words or more seldom repeat in
    sound texts: in a labelled sample they cover at most 28% of any good
    text. These limits therefore also reject texts that pass
    ``repeated_words_percent``.
    """

    min_words: int = 50
    repeated_words_percent: int = 50
    run_shares: tuple[tuple[int, float], ...] = ((5, 0.3), (10, 0.25))
    line_share: float = 0.5


def repeated(hashes: np.ndarray, run: int, n_words: int) -> np.ndarray:
    """Which words lie in a run whose hash occurs at least twice."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    steps = np.zeros(n_words + 1, np.int64)
    twice = np.zeros(hashes.size, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + run, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(text: bytes, rules: RepetitionRules) -> tuple:
    """Counts, shares and verdict of one text, in the order of ``PROFILE``."""
    words = text.split()
    n = len(words)
    lengths = np.fromiter(map(len, words) if text.isascii() else (len(w.translate(None, CONTINUATION)) for w in words), np.int64, n)
    chars = int(lengths.sum())
    # Equal words have equal hashes; they are only compared within this text.
    hashes = np.fromiter(map(hash, words), np.int64, n)
    runs = [3, *(length for length, _ in rules.run_shares)]
    inside, rolling = {}, hashes
    for length in range(2, min(n, max(runs)) + 1):
        rolling = rolling[:-1] * BASE + hashes[length - 1:]
        if length in runs:
            inside[length] = repeated(rolling, length, n)
    n_repeat = int(inside[3].sum()) if 3 in inside else 0
    shares = [float(lengths[inside[length]].sum() / chars) if length in inside else 0.0 for length, _ in rules.run_shares]

    lines = [line for line in text.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    line_chars = 0
    if n_dup_lines:
        seen: dict[bytes, int] = {}
        for line in lines:
            seen[line] = seen.get(line, 0) + 1
        line_chars = sum(k * len(line.translate(None, SPACES + CONTINUATION)) for line, k in seen.items() if k > 1)
    line_share = line_chars / chars if chars else 0.0

    base_failed = n < rules.min_words or 100 * n_repeat > rules.repeated_words_percent * n
    kept = not base_failed and line_share <= rules.line_share and all(
        share <= most for share, (_, most) in zip(shares, rules.run_shares, strict=True))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return n, chars, n_symbols, n_dup_lines, n_repeat, shares, line_share, base_failed, kept


PROFILE = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("run_shares", pa.list_(pa.float64())), ("line_share", pa.float64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()),
])
PROFILE_DDL = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
               "run_shares array<double>, line_share double, base_failed boolean, kept boolean")


def repetition_profile(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """A struct with a text's counts, repetition shares and verdict (``kept``).

    Words are separated by ASCII white space. NULL counts as a text without
    words, which is rejected like any text of fewer than ``min_words`` words.
    """

    @F.arrow_udf(PROFILE_DDL)
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [measure(value.as_py() or b"", rules) for value in batch]
            columns = zip(*rows, strict=True) if rows else [()] * len(PROFILE)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PROFILE, strict=True)], fields=list(PROFILE))

    # Declared as changing so that a filter on the result does not run it a second time.
    return profile.asNondeterministic()(text.cast("binary"))
