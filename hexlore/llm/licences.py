"""Licence scans: entire texts looked up by canonical digest.

A text is brought to a canonical form: lower case, without copyright lines, the
licence's name above it and punctuation, with equivalent spellings made equal. The digest of that form is
joined to the digests of known licences. What is looked up is a whole document,
and each of its lines, since licence notices are usually one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlore.llm.licence_texts import KNOWN

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n(©]*(copyright\s*(\(c\)|©|\d|by\s)|\(c\)\s*\d|©|all rights reserved).*$"
# Lines above a licence's own words: its name, and who holds the rights, however that is put. Further down, a sentence may wrap before "copyright".
TITLE = r'(?:the )?(?:mit|isc|(?:(?:new|modified|simplified) )?bsd(?: (?:zero|[0-3])[- ]clause)?(?: "\w+"(?: or "\w+")?)?) licen[cs]e(?: \((?:mit|isc|bsd)\))?'
HEADING = rf"^(?:[^\p{{L}}\n]*+(?:{TITLE}[^\p{{L}}\n]*+|(?:copyright|all rights reserved)\b.*+)?+\n){{1,40}}"
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized",
    "favour": "favor", "honour": "honor", "whilst": "while", "https": "http",
    "non commercial": "noncommercial", "sub license": "sublicense", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
}


def canonical(text: Column) -> Column:
    """Canonical form of a text: words of letters and digits, separated by single spaces."""
    terms = F.regexp_replace(F.regexp_replace(F.lower(text), HEADING, ""), COPYRIGHT_LINE, " ")
    words = F.regexp_replace(terms, r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(words)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Digests of known licences (``licence``, ``digest``), one row per distinct canonical text."""
    texts = spark.createDataFrame(known, "licence string, text string")
    return texts.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Returns, per document, the ``licence`` that its whole text is, and the sorted ``notices`` among its lines.

    Documents without either have NULL and an empty list, as do NULL and empty
    texts. Rows that repeat a ``doc_id`` share what any of them holds. Columns
    besides ``doc_id`` and ``text`` are ignored. ``known`` is small by nature
    and is sent to every task.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("text"), F.lit(False).alias("whole")))
    parts = F.concat(F.array(F.struct(F.col("text").alias("text"), F.lit(True).alias("whole"))), F.filter(lines, lambda x: F.length(F.trim(x["text"])) > 0))
    looked_up = (documents.select("doc_id", F.explode(parts).alias("part"))
                 .select("doc_id", "part.whole", F.sha2(canonical(F.col("part.text")), 256).alias("digest"))
                 .join(F.broadcast(known), "digest"))
    found = looked_up.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    return (documents.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
