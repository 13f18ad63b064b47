"""SimHash near-duplicates by the generalised pigeonhole principle.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Two fingerprints that differ in at most ``d`` bits
are found without comparing all pairs: the bits are split into groups with
thresholds that sum to ``d - groups + 1``, and such a pair stays within the
threshold of at least one group.

The plan follows the data. Bits that vary together share a group, as they tell
less apart. Thresholds are then chosen by dynamic programming over the number
of rows to probe and of candidates to verify, estimated from how often each bit
is set over all fingerprints. A group with threshold ``t`` is probed once for
each choice of ``t`` bits that may differ; candidates are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlore.llm.buckets import in_groups, spanning_links, whole_groups
from hexlore.operators.components import connected_components
from hexlore.session import stored

BITS = 64
SEED = 42
BLOCK = 16_384
SMALL = 16
PAIR_COST = 0.01


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > hashes.size, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; NULL counts as a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """

    @F.arrow_udf("bigint")
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(value.as_py() or b"", shingle) for value in batch], pa.int64())

    return each(text.cast("binary"))


def _unpacked(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bits_set_together(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how many fingerprints have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _unpacked(batch.column(0).to_numpy()).astype(np.float32)
            total += len(bits)
            together += bits.T @ bits
        first, second = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *first]), pa.array([-1, *second]), pa.array([total, *together[first, second].astype(np.int64)])], ["a", "b", "n"])

    # At most 2,081 rows come back, whatever the number of fingerprints.
    sums = rows.select("fingerprint").mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    total, together = 0, np.zeros((BITS, BITS))
    for a, b, n in sums:
        if a < 0:
            total = n
        else:
            together[a, b] = together[b, a] = n
    return total, together


def correlated_groups(total: int, together: np.ndarray, n_groups: int) -> list[list[int]]:
    """Splits the bits into groups of about equal size, putting correlated bits together."""
    share = together.diagonal() / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(n_groups):
        size = len(free) // (n_groups - k)
        group = [max(free, key=lambda bit: correlation[bit, free].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda bit: correlation[bit, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


@dataclass(frozen=True)
class Plan:
    """Groups of bits with their thresholds (-1: not probed) and the estimated cost."""

    groups: list[list[int]]
    thresholds: list[int]
    cost: float

    def masks(self) -> list[int]:
        """The bits that are compared by each probe."""
        return [sum(1 << bit for bit in group if bit not in free)
                for group, t in zip(self.groups, self.thresholds, strict=True) if t >= 0 for free in combinations(group, t)]


def plan(total: int, together: np.ndarray, distance: int) -> Plan:
    """Cheapest thresholds over splits into 2 to ``distance + 1`` groups."""
    share = together.diagonal() / max(total, 1)
    differ = 2 * share * (1 - share)
    plans = []
    for n_groups in range(min(2, distance + 1), distance + 2):
        groups = correlated_groups(total, together, n_groups)
        # best[u]: cheapest thresholds of the groups so far whose sum of (threshold + 1) is u.
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the group
            for bit in group:
                near = np.append(near * (1 - differ[bit]), 0) + np.append(0, near * differ[bit])
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for t in range(-1, distance - used + 1):
                    probes = comb(len(group), t) if t >= 0 else 0
                    # Pairs that agree on a probe's bits, summed over its probes.
                    pairs = sum(near[k] * comb(len(group) - k, t - k) for k in range(t + 1)) * total * total / 2
                    new = cost + total * probes + PAIR_COST * pairs
                    if used + t + 1 not in step or new < step[used + t + 1][0]:
                        step[used + t + 1] = (new, [*chosen, t])
            best = step
        cost, thresholds = best[distance + 1]
        plans.append(Plan(groups, thresholds, cost))
    return min(plans, key=lambda p: p.cost)


def _links(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            ids, prints = table.column("id").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
            sizes = np.diff(ends, prepend=0)
            group = np.repeat(np.arange(ends.size), sizes)
            small = np.flatnonzero((sizes > 1) & (sizes <= SMALL))
            keep = np.isin(group, small)
            src, dst = [], []
            s_ids, s_prints, s_group = ids[keep], prints[keep], group[keep]
            for lag in range(1, min(SMALL, s_ids.size)):
                near = (s_group[lag:] == s_group[:-lag]) & (np.bitwise_count(s_prints[lag:] ^ s_prints[:-lag]) <= distance)
                src.append(s_ids[:-lag][near])
                dst.append(s_ids[lag:][near])
            for k in np.flatnonzero(sizes > SMALL):
                part = slice(ends[k] - sizes[k], ends[k])
                own, own_ids = prints[part], ids[part]
                a, b = spanning_links(own.size, lambda row, rest, own=own: np.bitwise_count(own[rest] ^ own[row]) <= distance)
                src.append(own_ids[a])
                dst.append(own_ids[b])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[:0], *x]), pa.int64()) for x in (src, dst)], ["src", "dst"])
    return compare


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Returns ``doc_id``, ``fingerprint`` (signed) and ``component_id`` for every row.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; the component is the smallest ``doc_id`` reachable, itself
    included. NULL and empty texts share fingerprint 0 and are linked like any
    other. Equal fingerprints are compared once, so a large group of copies
    costs no more than one of them. A NULL ``doc_id`` gets its group's smallest
    id. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    rows = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    masks = plan(*bits_set_together(distinct), distance).masks()
    probes = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for k, mask in enumerate(masks)])
    # A group of NULL ids alone has no id to link by and stays as it is.
    probed = distinct.where("id is not null").select("id", "fingerprint", F.explode(probes).alias("bucket"))
    links = in_groups(probed, BLOCK).mapInArrow(_links(distance), "src bigint, dst bigint")
    found = connected_components(links).withColumnRenamed("node", "id")
    classes = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
