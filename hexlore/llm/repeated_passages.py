"""Removing word sequences that repeat across documents: prefix-partitioned suffix trees.

A suffix is what follows a word. In the tree of all suffixes, an internal node
at a depth of ``window`` words or more is a passage that occurs at least twice;
the union of such passages gives the maximal repeats. Every occurrence but the
first is removed.

The tree is never built whole:

1. Most suffixes share no long passage with another document. Each window of
   words names the smallest hash among its short word runs; equal windows name
   equal runs. Only windows whose run is named in several documents go on.
2. Their suffixes are split by prefix into groups. A prefix has a few words,
   and more where many documents share it, so that groups fit in memory.
3. A group's subtree is walked in sorted order. A deep node is addressed by the
   64-bit hash of its whole path, beside 32 bits of its prefix's, so that
   suffixes of a prefix that very many documents share are still told apart; of
   its leaves, all but those of the first document are repeats.

A passage that very many documents share is dealt into shares. Each share is
walked on its own, and only the first documents of shares meet in a second walk,
so no task sees all leaves of such a node.

Exact copies of a text are found by their digest, in the same two walks, and
skip the other steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.llm.rolling import BASE, hash_spans
from hexlore.session import stored

RUN = 5
LONG_PREFIX = 12
SHARED_BY_MANY = 20_000  # documents naming a run from which suffixes are split by the longer prefix
SHARES = 1024  # into which leaves of a node are dealt where it may have very many
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
COPY = -1


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the words between ASCII white space."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    return hash_spans(np.frombuffer(text, np.uint8), *word_spans(text))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    starts = np.arange(max(0, words.size - length + 1))
    return hash_spans(words, starts, starts + length)


def named_runs(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash among the runs inside it."""
    short = min(RUN, window)
    least, covered, width = run_hashes(words, short), 1, window - short + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:]) if least.size > step else least[:0]
        covered += step
    return least.view(np.int64)


def _named(window: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, runs = [], []
            for value in batch.column("text"):
                text = value.as_py() or b""
                digests.append(np.frombuffer(xxhash.xxh3_128_digest(text), np.int64))
                runs.append(np.unique(named_runs(word_hashes(text), window)))
            halves = np.array(digests, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_key"), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                                              pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "_key", "prefix", "path", "runs"])
    return each


LEAVES = "prefix bigint, path bigint, share int, doc_id bigint, _key bigint, start int"


def _shares(doc_ids: np.ndarray) -> np.ndarray:
    return (doc_ids.view(np.uint64) * np.uint64(BASE) % np.uint64(SHARES)).astype(np.int32) + 1


def _suffixes(window: int):
    """Suffixes of windows whose run other documents name too; of equal ones in a document, the first."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, value, shared, common in zip(*(batch.column(k) for k in ("doc_id", "_key", "text", "_shared", "_common")), strict=True):
                words = word_hashes(value.as_py() or b"")
                runs = named_runs(words, window)
                starts = np.flatnonzero(np.isin(runs, shared.values.to_numpy()))
                if not starts.size:
                    continue
                paths, first = np.unique(run_hashes(words, window)[starts], return_index=True)
                starts = starts[first]
                prefixes, docs = run_hashes(words, min(RUN, window))[starts], np.full(starts.size, doc_id.as_py())
                shares = np.zeros(starts.size, np.int32)
                if len(common.values):
                    often = np.isin(runs[starts], common.values.to_numpy())
                    prefixes[often] = run_hashes(words, min(LONG_PREFIX, window))[starts[often]]
                    shares[often] = _shares(docs[often])
                yield pa.RecordBatch.from_arrays([
                    pa.array((prefixes >> np.uint64(32)).view(np.int64)), pa.array(paths.view(np.int64)), pa.array(shares), pa.array(docs),
                    pa.array(np.full(starts.size, key.as_py())), pa.array(starts.astype(np.int32))], ["prefix", "path", "share", "doc_id", "_key", "start"])
    return each


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks subtrees in sorted order and marks the leaves of each node after those of its first document.

    Leaves of the first document are passed on where the node has other shares.
    """
    node, owner = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        prefixes, paths, shares, docs = (batch.column(k).to_numpy() for k in ("prefix", "path", "share", "doc_id"))
        new = np.ones(paths.size, bool)
        new[1:] = (prefixes[1:] != prefixes[:-1]) | (paths[1:] != paths[:-1]) | (shares[1:] != shares[:-1])
        new[0] = node != (prefixes[0], paths[0], shares[0])
        # The document of the node's first leaf, for every leaf.
        place = np.maximum.accumulate(np.where(new, np.arange(paths.size), -1))
        first = np.where(place >= 0, docs[place], owner if owner is not None else 0)
        node, owner = (prefixes[-1], paths[-1], shares[-1]), first[-1]
        later = docs != first
        marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(later)], [*batch.schema.names, "later"])
        yield marked.filter(pa.array(later | (shares > 0)))


def later_leaves(leaves: DataFrame, name: str) -> DataFrame:
    """Of leaves with equal ``prefix`` and ``path``, those that are not of the smallest ``doc_id``."""
    def walked(rows: DataFrame) -> DataFrame:
        return (rows.repartition("prefix", "share").sortWithinPartitions("prefix", "share", "path", "doc_id")
                .mapInArrow(_walk, f"{LEAVES}, later boolean"))
    shares = stored(walked(leaves), name)
    firsts = walked(shares.where("not later").withColumn("share", F.lit(0)).select(leaves.columns))
    return shares.where("later").unionByName(firsts.where("later")).select("doc_id", "_key", "start")


def _cut(window: int):
    """Removes the words that repeated windows cover; later repeats inside a document are found here."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for value, repeats in zip(batch.column("text"), batch.column("starts"), strict=True):
                text = value.as_py()
                starts, ends = word_spans(text or b"")
                steps = np.zeros(starts.size + 1, np.int64)
                if starts.size >= window:
                    known = repeats.values.to_numpy() if repeats.is_valid else np.empty(0, np.int32)
                    paths = run_hashes(word_hashes(text), window)
                    again = np.ones(paths.size, bool)
                    if COPY not in known:
                        again[np.unique(paths, return_index=True)[1]] = False
                        again[known[known < paths.size]] = True
                    steps[:paths.size] += again
                    steps[window:] -= again
                gone = np.cumsum(steps[:-1]) > 0
                if gone.any():
                    # A removed word goes with the white space after it.
                    edges = np.append(starts, len(text))
                    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))
                    text = text[:starts[0]] + b"".join(text[edges[a]:edges[b]] for a, b in zip(turns[::2], turns[1::2], strict=True))
                texts.append(text)
                n_words.append(starts.size)
                n_removed.append(int(gone.sum()))
            kept = [name for name in batch.schema.names if name not in ("text", "starts")]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(texts, pa.binary()), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64())], [*kept, "text", "n_words", "n_removed"])
    return each


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Cuts every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document. Windows are judged on the texts given, not on what is left.
    Returns the documents with the words that stay as ``text``, their spacing
    unchanged, and adds ``n_words`` and ``n_removed`` (columns of those names
    are replaced). Words end at ASCII white space. NULL texts stay NULL and
    count as without words. Rows that repeat a ``doc_id`` are parts of one
    document: each loses what earlier documents hold or what repeats inside it,
    but they do not remove each other's words. Rows without a ``doc_id`` lose
    only what repeats inside them.
    """
    # A row is known by its doc_id and, where several texts share that, by its text too, so that parts of one document stay apart.
    text_key = F.xxhash64("text")
    parted = stored(documents.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min(text_key).alias("_a"), F.max(text_key).alias("_b"))
                    .where("_a != _b").select("_id"), "documents_in_parts")
    plain = documents.select(*(name for name in documents.columns if name.lower() not in ("text", "n_words", "n_removed", "starts", "_key", "_id")),
                             F.col("text").cast("binary").alias("text"))
    given = plain.join(parted, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_key", F.when(F.col("_id").isNotNull(), text_key).otherwise(F.lit(0).cast("long"))).drop("_id")
    row = ["doc_id", "_key"]
    kept = [name for name in given.columns if name not in ("text", "_key")]
    order = [name for name in documents.columns if name in kept or name.lower() == "text"]
    identified = given.where("doc_id is not null")
    named = stored(identified.select(F.col("doc_id").cast("bigint").alias("doc_id"), "_key", "text")
                   .mapInArrow(_named(window), "doc_id bigint, _key bigint, prefix bigint, path bigint, runs array<bigint>"), "named_runs")
    share = (F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) + 1).cast("int")
    texts = named.select("prefix", "path", share.alias("share"), *row, F.lit(COPY).alias("start"))
    copies = stored(later_leaves(texts, "equal_texts").distinct(), "copies")

    rows = named.join(copies, row, "left_anti").select(*row, F.explode("runs").alias("run"))
    shared = rows.groupBy("run").count().where("count > 1").select("run", (F.col("count") > SHARED_BY_MANY).alias("_often"))
    by_document = rows.join(shared, "run").groupBy(*row).agg(
        F.collect_set("run").alias("_shared"), F.collect_set(F.when(F.col("_often"), F.col("run"))).alias("_common"))

    # Both joins below read exactly these rows and columns by the same keys, so that Spark shuffles the texts once for both.
    repeats = later_leaves(identified.join(by_document, row).mapInArrow(_suffixes(window), LEAVES), "repeated_windows")
    starts = repeats.unionByName(copies).groupBy(*row).agg(F.collect_set("start").alias("starts"))

    marked = (identified.join(starts, row, "left").select(*kept, "text", "starts")
              .unionByName(given.where("doc_id is null").select(*kept, "text", F.lit(None).cast("array<int>").alias("starts"))))
    schema = marked.select(*kept, "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return marked.mapInArrow(_cut(window), schema).withColumn("text", F.col("text").cast("string")).select(*order, "n_words", "n_removed")
