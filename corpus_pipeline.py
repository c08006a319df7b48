"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that the next
one works on; the last returns packed pieces.  ``folder`` holds the labels that
the toxicity stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.packing import packed_documents
from feedloom.llm.repeated_passages import remove_repeats
from feedloom.llm.simhash import keep_one_each
from feedloom.llm.surrogates import new_key, replace_personal_data
from feedloom.llm.toxicity import held_out, learn, with_scores
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars made to fit the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents more likely toxic than not; null and empty texts stay."""
    lexicon = learn(docs, read_table(spark, folder, "labels").where(~held_out()))
    return with_scores(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    rest = remove_repeats(docs, as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    return with_length(rest, docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return with_length(replace_personal_data(docs, new_key()), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return packed_documents(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs, work = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, folder), f"{work}/{name}")
    return docs
