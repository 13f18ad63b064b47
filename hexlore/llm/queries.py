"""The training-data jobs over a folder of Parquet tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlore.llm.additive_model import AdditiveModel, fit_labelled, score
from hexlore.llm.chat_format import format_turns, summarise_formatted
from hexlore.llm.chunk_ids import read_bytes
from hexlore.llm.embedding_links import link_embeddings
from hexlore.llm.licences import find_licences, known_digests
from hexlore.llm.packing import Capacity, encode_pieces, pack_pieces
from hexlore.llm.repeated_passages import remove_repeats
from hexlore.llm.repetition import repetition_profile
from hexlore.llm.sentence_pieces import encode_and_decode
from hexlore.llm.simhash import near_duplicates
from hexlore.llm.text_features import text_features
from hexlore.llm.token_files import read_token_files, write_token_files
from hexlore.llm.url_filter import Rule, judge_urls
from hexlore.llm.vector_codes import compress
from hexlore.session import fresh_folder, stored

KEPT_SCORE = 0.3
SEQUENCE_TOKENS = 2048
BATCH_BYTES = "4m"
URL_RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True),
             Rule("net", "/es/", False), Rule("net", "/fr/", False)]


def bound_batches(spark: SparkSession) -> None:
    """Sets how much text the session hands to Python at a time, so that executors with little memory can run several tasks."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return read_bytes(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors at a cosine of 0.95 or more, with the one to keep of each group."""
    return link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups of near-duplicates."""
    found = near_duplicates(_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and checks them: each document's place, length and checksum as read back."""
    path = fresh_folder(spark, "token_files")
    write_token_files(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    return _documents(spark, tables_dir).select("doc_id", repetition_profile(F.col("text")).alias("profile")).select("doc_id", "profile.*")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that a document's whole text or single lines are."""
    return find_licences(_documents(spark, tables_dir), known_digests(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of at most 2048 tokens."""
    return pack_documents(_documents(spark, tables_dir))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Encodes, cuts and packs documents; ``ids_crc32`` is the checksum of a piece's ids."""
    pieces = stored(encode_pieces(documents, tokenizer_file("word_bpe_49k.json"), end_id=0, longest=SEQUENCE_TOKENS), "pieces")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), Capacity(SEQUENCE_TOKENS))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 20 or more words that occur earlier."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    kept = F.concat_ws(" ", F.coalesce(words, F.array().cast("array<string>")))
    documents = _documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and summarises what is read back from the output."""
    return summarise_formatted(stored(format_turns(conversations), "formatted_turns"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(featured: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fits the quality classifier on labelled documents that are not held out."""
    learned = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_labelled(featured.select("doc_id", "features").join(learned, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from its form; 1 is best."""
    featured = stored(_documents(spark, tables_dir).select("doc_id", text_features(F.col("text")).alias("features")), "text_features")
    model = fit_quality(featured, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = featured.select("doc_id", held_out().alias("held_out"), score(model, F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_SCORE).cast("int"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    encoded = encode_and_decode(_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 code bytes, with the error that the codes leave."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or by its likeness to URLs that they allow."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)
