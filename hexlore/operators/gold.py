"""Silver to Gold: one sentence per row, one narrative and one vector per cell.

The narrative of a cell is the ``" Additionally, "``-joined sentences of all
its Silver rows, in a fixed order (hash sub-group, then capture time,
observation id, ingest time and sentence text), so reruns give the same text
and vector.

A busy cell may hold a tenth of all rows, so its narrative is built and stored
in parts of 1,024 sentences. It becomes one value only where somebody reads
``sector_narrative``; vectors are searched without touching any text.

The vector reads only the first 512 tokens of the narrative. The encoder gets
the first sentences that hold as many, whatever their length, rather than a
busy cell's whole narrative; the result is identical.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexlore.functions import encoder as E
from hexlore.functions.text import NARRATIVE_SEPARATOR, describe_row
from hexlore.operators.ranking import numbered
from hexlore.session import fit_long_texts

SEPARATOR_TOKENS = len(re.findall(r"\w+", NARRATIVE_SEPARATOR))

GOLD_COLUMNS = ["h3_index", "sector_narrative", "vector_embedding"]
PART_SENTENCES = 1024
ROW_GROUP_BYTES = 4 << 20  # readers hold the texts of a whole row group at a time


def sentence_order(df: DataFrame, text: str = "descriptive_text") -> list[Column]:
    """The fixed sentence order: capture time, id and ingest time where present, then the text."""
    keys = [c for c in ("captured_at", "surveyed_at", "obs_id", "point_id", "ingested_at") if c in df.columns]
    return [F.col(c) for c in keys] + [F.col(text)]


def with_sentences(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Silver rows with ``descriptive_text``, their sentence."""
    return silver.withColumn("descriptive_text", describe_row(silver, columns))


def _first_tokens(texts: Column) -> Column:
    """The first of some texts, up to the one in which the encoder's last token lies."""
    start = F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).alias("tokens"))
    return F.aggregate(texts, start, lambda taken, text: F.when(taken["tokens"] < E.MAX_TOKENS, F.struct(
        F.concat(taken["texts"], F.array(text)).alias("texts"),
        (taken["tokens"] + F.size(E.all_tokens(text))).alias("tokens"))).otherwise(taken), lambda taken: taken["texts"])


def joined_sentences(sentences: DataFrame, text: str = "descriptive_text", salts: int = 8) -> DataFrame:
    """One row per cell: its full narrative, and as ``head`` the part of it that the encoder reads.

    A cell's sentences are split over ``salts`` sub-groups by a hash of the
    sort key; each sub-group sorts and joins its share in its own task, and
    the cell's narrative is the sub-narratives in sub-group order. A busy cell
    is thus sorted by many tasks, and the last step only concatenates
    ``salts`` texts. The order is fixed: sub-group, then the sentence key.
    """
    order = sentence_order(sentences, text)
    entry = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    salted = sentences.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    parts = salted.groupBy("h3_index", "_salt").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    texts = F.transform(F.col("_entries"), lambda e: e[f"k{len(order) - 1}"])
    parts = parts.select("h3_index", F.struct(
        F.col("_salt").alias("salt"),
        F.array_join(texts, NARRATIVE_SEPARATOR).alias("text"),
        _first_tokens(texts).alias("head")).alias("_part"))
    cells = parts.groupBy("h3_index").agg(F.array_sort(F.collect_list("_part")).alias("_parts"))
    return cells.select(
        "h3_index", F.array_join(F.transform("_parts", lambda p: p["text"]), NARRATIVE_SEPARATOR).alias("sector_narrative"),
        F.array_join(F.flatten(F.transform("_parts", lambda p: p["head"])), NARRATIVE_SEPARATOR).alias("head"))


def narrative_parts(sentences: DataFrame, vector: bool = True, encoder: E.ModelEncoder | None = None,
                    text: str = "descriptive_text", salts: int = 8) -> DataFrame:
    """Narratives in rows of bounded size: ``h3_index``, ``part``, ``sector_narrative`` and ``vector_embedding``.

    Parts of ``PART_SENTENCES`` sentences are counted from 0 within the cell.
    With ``vector``, one more row of each cell has its vector, and neither a
    part nor text. :func:`whole_cells` makes one row of a cell's rows. The order
    of sentences is that of :func:`joined_sentences`.
    """
    order = sentence_order(sentences, text)
    keys = [f"k{i}" for i in range(len(order))]
    salt = F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int")
    rows = sentences.select("h3_index", salt.alias("salt"), *(c.alias(k) for c, k in zip(order, keys, strict=True)))
    placed = numbered(rows, ["h3_index"], ["salt", *keys], "placed_sentences").select("h3_index", "position", F.col(keys[-1]).alias("text"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("position", "text"))), lambda e: e["text"])
    part = F.floor(F.col("position") / PART_SENTENCES).cast("int").alias("part")
    parts = placed.groupBy("h3_index", part).agg(F.array_join(texts, NARRATIVE_SEPARATOR).alias("sector_narrative"))
    if not vector:
        return parts.withColumn("vector_embedding", F.lit(None).cast("array<float>"))
    # Separators are tokens too, so more sentences than these are never read.
    first = placed.where(F.col("position") <= E.MAX_TOKENS).groupBy("h3_index").agg(texts.alias("texts"))
    if encoder is None:
        read = E.hashing_vector(F.array_join(_first_tokens(F.col("texts")), NARRATIVE_SEPARATOR))
    else:
        read = encoder.vector(F.array_join("texts", NARRATIVE_SEPARATOR))
    return parts.unionByName(first.select("h3_index", read.alias("vector_embedding")), allowMissingColumns=True)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the parts of each cell; a narrative leaves in a batch of its own, so only one is on its way at a time."""
    texts, vectors = {}, {}
    for batch in batches:
        text, vector = batch.column("sector_narrative"), batch.column("vector_embedding") if "vector_embedding" in batch.schema.names else None
        for row, (cell, part) in enumerate(zip(batch.column("h3_index").to_pylist(), batch.column("part").to_pylist(), strict=True)):
            held = texts.setdefault(cell, [])
            if part is not None and text[row].is_valid:
                held.append((part, text[row].as_buffer().to_pybytes()))
            if vector is not None and (cell not in vectors or vector[row].is_valid):
                vectors[cell] = vector.take(pa.array([row]))
    while texts:
        cell, held = texts.popitem()
        held.sort()
        joined = pa.py_buffer(NARRATIVE_SEPARATOR.encode().join([text for _, text in held]))
        del held
        ends = pa.array([0, joined.size], pa.int32()).buffers()[1]
        columns = {"h3_index": pa.array([cell], pa.string()), "sector_narrative": pa.StringArray.from_buffers(1, ends, joined)}
        yield pa.RecordBatch.from_pydict(columns | ({"vector_embedding": vectors.pop(cell)} if vectors else {}))
        del joined, columns


def whole_cells(parts: DataFrame) -> DataFrame:
    """One row per cell from the rows of :func:`narrative_parts`, its narrative in one value.

    A busy cell's narrative may take a good part of an executor's memory. It is
    joined outside the heap, which then only holds what the reader of the row
    needs. Where no whole text is read, use :func:`cell_vectors` or :func:`openings`.
    """
    fit_long_texts(parts.sparkSession, "sector_narrative")
    rows = parts.select("h3_index", "part", *(c for c in GOLD_COLUMNS[1:] if c in parts.columns))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.drop("part").dtypes)
    return rows.repartition("h3_index").mapInArrow(_join_parts, schema)


def cell_vectors(kb: DataFrame) -> DataFrame:
    """Every cell of a knowledge base, whole or in parts, with its vector only."""
    return kb.groupBy("h3_index").agg(F.first("vector_embedding", ignorenulls=True).alias("vector_embedding"))


def in_parts(kb: DataFrame) -> DataFrame:
    """A knowledge base in the columns of :func:`narrative_parts`; whole cells count as one part each."""
    return kb if "part" in kb.columns else kb.withColumn("part", F.lit(0))


def openings(parts: DataFrame) -> DataFrame:
    """Every cell with its vector and only the first part of its narrative, which holds all that the encoder reads."""
    return parts.where("part is null or part = 0").groupBy("h3_index").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in GOLD_COLUMNS[1:]))


def narratives(sentences: DataFrame, vector: bool = True, encoder: E.ModelEncoder | None = None,
               text: str = "descriptive_text", salts: int = 8) -> DataFrame:
    """One row per cell: its full narrative and, with ``vector``, the narrative's vector."""
    parts = narrative_parts(sentences, vector, encoder, text, salts)
    return whole_cells(parts if vector else parts.drop("vector_embedding"))


def gold_parts(silver: DataFrame, columns: list[str] | None = None, encoder: E.ModelEncoder | None = None) -> DataFrame:
    """The knowledge base of a Silver table as it is stored, in the rows of :func:`narrative_parts`."""
    return narrative_parts(with_sentences(silver, columns), encoder=encoder)


def build_gold(silver: DataFrame, columns: list[str] | None = None,
               encoder: E.ModelEncoder | None = None) -> DataFrame:
    """The knowledge base of a Silver table: h3_index, sector_narrative, vector_embedding."""
    return whole_cells(gold_parts(silver, columns, encoder)).select(*GOLD_COLUMNS)


def capped_narratives(sentences: DataFrame, max_sentences: int = 64, salts: int = 32) -> DataFrame:
    """Each cell's narrative of its first ``max_sentences`` sentences in the fixed order.

    A busy cell is split over ``salts`` sub-groups, each keeping its own first
    ``max_sentences``; the final pick ranks at most ``salts * max_sentences``
    rows per cell, so no task sorts a whole busy cell.
    """
    order = sentence_order(sentences)
    salted = sentences.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("h3_index", "_salt").orderBy(*order))).where(F.col("_r") <= max_sentences)
    kept = first.withColumn("_r", F.row_number().over(
        Window.partitionBy("h3_index").orderBy(*order))).where(F.col("_r") <= max_sentences)
    counts = sentences.groupBy("h3_index").agg(F.count(F.lit(1)).alias("n_sentences"))
    # One sub-group, so the narrative keeps the sentences in capture order.
    nar = narratives(kept.drop("_salt", "_r"), salts=1)
    return (nar.join(counts, "h3_index")
            .withColumn("kept_sentences", F.least(F.col("n_sentences"), F.lit(max_sentences)).cast("int"))
            .select("h3_index", "n_sentences", "kept_sentences", "sector_narrative", "vector_embedding"))


def token_overflow(sentences: DataFrame, limit: int = E.MAX_TOKENS) -> DataFrame:
    """Per cell: sentences, narrative length in code points, tokens and whether they exceed ``limit``.

    Sums per sentence, so no narrative is ever built.
    """
    sep_chars = len(NARRATIVE_SEPARATOR)
    per = sentences.select("h3_index", F.char_length("descriptive_text").alias("_chars"),
                           F.size(E.all_tokens(F.col("descriptive_text"))).alias("_tokens"))
    agg = per.groupBy("h3_index").agg(F.count(F.lit(1)).alias("sentences"),
                                     F.sum("_chars").alias("_c"), F.sum("_tokens").alias("_t"))
    return agg.select(
        "h3_index", "sentences",
        (F.col("_c") + (F.col("sentences") - 1) * sep_chars).cast("bigint").alias("narrative_chars"),
        (F.col("_t") + (F.col("sentences") - 1) * SEPARATOR_TOKENS).cast("bigint").alias("tokens"),
    ).withColumn("truncated", F.col("tokens") > limit)


def check_knowledge_base(kb: DataFrame, dim: int = E.DIM) -> DataFrame:
    """One row of counts that are all 0 for a sound knowledge base, plus its cell count."""
    v = F.col("vector_embedding")
    bad_len = v.isNull() | (F.size(v) != dim)
    non_finite = F.exists(v, lambda x: x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf")))
    zero = F.forall(v, lambda x: x == 0)
    return kb.agg(
        F.count(F.lit(1)).alias("cells"),
        (F.count(F.lit(1)) - F.count_distinct("h3_index")).alias("duplicate_cells"),
        F.count_if(bad_len).alias("wrong_length"),
        F.count_if(F.coalesce(non_finite, F.lit(False))).alias("non_finite"),
        F.count_if(F.coalesce(zero & (F.size(v) > 0), F.lit(False))).alias("zero_vectors"),
        F.count_if(F.col("sector_narrative").isNull() | (F.col("sector_narrative") == "")).alias("empty_narratives"),
    )


def write_knowledge_base(kb: DataFrame, path: str, silver: DataFrame | None = None) -> bool:
    """Writes the knowledge base as Parquet at ``path``, replacing it; False (and untouched) when it would be empty.

    ``kb`` has whole cells or, from :func:`gold_parts`, cells in parts. It is
    empty if ``silver``, the rows it is made of, is. Without them, the first
    cells have to be built to find out.
    """
    if (kb if silver is None else silver).isEmpty():
        return False
    in_parts(kb).write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return True


def read_parts(spark, path: str) -> DataFrame:
    """A stored knowledge base in the rows of :func:`narrative_parts`."""
    return spark.read.parquet(path).select("h3_index", "part", "sector_narrative", "vector_embedding")


def read_knowledge_base(spark, path: str) -> DataFrame:
    """A stored knowledge base, one row per cell."""
    return whole_cells(read_parts(spark, path)).select(*GOLD_COLUMNS)
