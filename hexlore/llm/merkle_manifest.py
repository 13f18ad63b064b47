"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows become leaves, and every eight consecutive nodes become their parent.
Each language has a tree of its own, and the roots of these trees are the
leaves of a last one.

Trees are kept in the van Emde Boas layout. A tree is cut at half its height
into a top tree and its subtrees, each is cut in the same way again, and every
part lies in one piece. A path from leaf to root then touches few pieces,
whatever the size of a page, a cache or a file. The largest pieces are the rows
of a stored table: a block holds an aligned subtree of ``BLOCK_HEIGHT`` levels,
and blocks are built over the roots of other blocks until one is left. Inside a
block, nodes are found by address arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlore.operators.ranking import numbered
from hexlore.session import stored

ARITY = 8
BLOCK_HEIGHT = 4  # a block of 4,096 leaves takes 150 kB
DIGEST = 32
PATH = "array<struct<before:string,after:string>>"
PATHS = f"_tree string, _block bigint, subroot binary, above {PATH}"


def tree_size(levels: int) -> int:
    """Nodes of a complete tree."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def addresses(depth: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at some places of one depth lie in a tree of so many levels; the root has depth 0 and address 0."""
    if levels == 1:
        return np.zeros_like(places)
    top = levels // 2
    if depth < top:
        return addresses(depth, places, top)
    leaves = ARITY ** (depth - top)
    return tree_size(top) + places // leaves * tree_size(levels - top) + addresses(depth - top, places % leaves, levels - top)


def levels_above(leaves: int, block: int, highest: int) -> int:
    """Levels above a block's leaves: all of them, unless the block is the whole tree."""
    if block:
        return highest
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def _counts(leaves: int, height: int) -> list[int]:
    """Nodes of each level from the leaves up."""
    return [-(-leaves // ARITY ** level) for level in range(height + 1)]


def build_tree(leaves: bytes, height: int) -> bytes:
    """Digests of all nodes over a run of leaf digests, by address."""
    nodes = np.zeros((tree_size(height + 1), DIGEST), np.uint8)
    level = np.frombuffer(leaves, np.uint8).reshape(-1, DIGEST)
    run = 2 * DIGEST * ARITY
    for depth in range(height, -1, -1):
        nodes[addresses(depth, np.arange(len(level)), height + 1)] = level
        text = level.tobytes().hex().encode()
        level = np.frombuffer(b"".join(sha256(text[a:a + run]).digest() for a in range(0, len(text), run)), np.uint8).reshape(-1, DIGEST)
    return nodes.tobytes()


def sibling_paths(nodes: bytes, leaves: int, height: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf and each level from the leaves up, the digests before and after its node in its run."""
    table = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    width = 2 * DIGEST
    levels = [table[addresses(height - up, np.arange(count), height + 1)].tobytes().hex()
              for up, count in enumerate(_counts(leaves, height)[:height])]
    for leaf in range(leaves):
        path, place = [], leaf
        for text in levels:
            start, own = place // ARITY * ARITY * width, place * width
            path.append((text[start:own], text[own + width:start + ARITY * width]))
            place //= ARITY
        yield path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for before, after in path:
        leaf = sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def _block(highest: int):
    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, tree, block = rows.sort_by("position"), key[0].as_py(), key[1].as_py()
        height = levels_above(rows.num_rows, block, highest)
        nodes = build_tree(b"".join(rows.column("digest").to_pylist()), height)
        return pa.table({"tree": pa.array([tree], pa.string()), "block": pa.array([block], pa.int64()),
                         "items": pa.array([rows.column("item").to_pylist()], pa.list_(pa.int64())),
                         "received": pa.array([rows.column("received").to_pylist()], pa.list_(pa.binary())),
                         "height": pa.array([height], pa.int32()), "nodes": pa.array([nodes], pa.binary())})
    return build


BLOCKS = "tree string, block bigint, items array<bigint>, received array<binary>, height int, nodes binary"


def build_blocks(leaves: DataFrame, highest: int) -> list[DataFrame]:
    """Stored blocks of all trees, one table a layer from the leaves up; the last has one block for each tree.

    Leaves have ``tree``, ``position``, ``digest`` and what their block keeps
    beside them: ``item`` and ``received``.
    """
    layers = []
    while True:
        grouped = leaves.withColumn("block", F.floor(F.col("position") / ARITY ** highest)).groupBy("tree", "block")
        layers.append(stored(grouped.applyInArrow(_block(highest), BLOCKS), "manifest_blocks"))
        if not layers[-1].agg(F.max("block")).first()[0]:
            return layers
        leaves = layers[-1].select("tree", F.col("block").alias("position"), _root().alias("digest"),
                                   F.lit(None).cast("bigint").alias("item"), F.lit(None).cast("binary").alias("received"))


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST)


def _descend(highest: int):
    """Paths of a block's leaves up to the last root."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                above = [(level["before"], level["after"]) for level in row["above"]]
                paths = [path + above for path in sibling_paths(row["nodes"], len(row["items"]), row["height"])]
                first = row["block"] * ARITY ** highest
                yield pa.RecordBatch.from_pydict({
                    "_tree": pa.array([row["tree"]] * len(paths), pa.string()),
                    "_block": pa.array(range(first, first + len(paths)), pa.int64()),
                    "subroot": pa.array([row["subroot"]] * len(paths), pa.binary()),
                    "above": pa.array([[{"before": a, "after": b} for a, b in path] for path in paths],
                                      pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})
    return each


def _leaf_paths(blocks: DataFrame, highest: int) -> DataFrame:
    return blocks.select("tree", "block", "items", "height", "nodes", "subroot", "above").mapInArrow(_descend(highest), PATHS)


def with_paths(layers: list[DataFrame], above: DataFrame, highest: int) -> DataFrame:
    """Blocks of the lowest layer with the path ``above`` them, given ``subroot`` and the path above each ``_tree``."""
    blocks = layers[-1].join(above, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    for lower in reversed(layers[:-1]):
        blocks = (lower.join(_leaf_paths(blocks, highest), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
                  .drop("_tree", "_block"))
    return blocks


def _proofs(root: str):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                above = [(level["before"], level["after"]) for level in row["above"]]
                digests = np.frombuffer(row["nodes"], np.uint8).reshape(-1, DIGEST)
                leaves = digests[addresses(row["height"], np.arange(len(row["items"])), row["height"] + 1)]
                proofs, folded = [], []
                for path, received in zip(sibling_paths(row["nodes"], len(row["items"]), row["height"]), row["received"], strict=True):
                    path += above
                    proofs.append(sha256("".join(before + after for before, after in path).encode()).hexdigest())
                    folded.append(fold(received.hex(), path))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["items"], pa.int64()), "leaf": [leaf.tobytes().hex() for leaf in leaves],
                    "subroot": [row["subroot"].hex()] * len(leaves), "root": [root] * len(leaves), "proof_sha256": proofs,
                    "folded_root": folded, "verified": [found == root for found in folded]})
    return each


def row_digest(*values: Column) -> Column:
    """SHA-256 over each value's UTF-8 length and text; a NULL is a dash."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256))


def check_received(documents: DataFrame, highest: int = BLOCK_HEIGHT) -> DataFrame:
    """Builds the manifest of documents and checks received copies of their texts against it.

    Takes ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and
    ``received_text``, the text of the copy; other columns are ignored. Returns
    each document's ``leaf``, its language's ``subroot``, the dataset's ``root``
    and the digest of its siblings (``proof_sha256``), all from the documents
    as they are; ``folded_root``, which the copy gives with those siblings; and
    whether the copy is ``verified``. A copy that differs in any byte is not.

    Documents without a language share a tree. Rows that repeat a ``doc_id``
    are all kept, ordered by their digests; those without one come first. NULL
    and empty texts differ. An empty table gives an empty result. ``highest`` is
    the height of stored blocks and does not change the result.
    """
    facts = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    hashed = documents.select(F.col("lang").alias("tree"), F.col("doc_id").cast("bigint").alias("item"),
                              row_digest(*facts, F.col("text")).alias("digest"), row_digest(*facts, F.col("received_text")).alias("received"))
    layers = build_blocks(numbered(hashed, ["tree"], ["item", "digest"], "manifest_leaves"), highest)
    subroots = layers[-1].select(F.col("tree").alias("language"), _root().alias("digest"))
    ranked = numbered(subroots, [], ["language"], "manifest_languages")
    collection = build_blocks(ranked.select(F.lit(None).cast("string").alias("tree"), "position", "digest",
                                            F.col("position").alias("item"), F.col("digest").alias("received")), highest)
    last = collection[-1].select(_root().alias("root")).first()
    root = bytes(last.root).hex() if last else ""
    top = collection[-1].select(F.col("tree").alias("_tree"), _root().alias("subroot"), F.array().cast(PATH).alias("above"))
    paths = _leaf_paths(with_paths(collection, top, highest), highest).select("_block", "above")
    above = ranked.join(paths, F.col("position") == F.col("_block")).select(F.col("language").alias("_tree"), F.col("digest").alias("subroot"), "above")
    return with_paths(layers, above, highest).mapInArrow(
        _proofs(root), "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
