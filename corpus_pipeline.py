"""Prepare the stored documents for training, stage by stage.

Each stage gets what the one before it kept and is written as Parquet before the next
reads it. All but the last return documents with their columns; the last returns the token
ids of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.bpe import default_ranks, encode_documents
from airsentinel.llm.decontamination import contained_items
from airsentinel.llm.near_duplicates import shingle_components
from airsentinel.llm.pii import fit_spans, redact_documents
from airsentinel.llm.toxicity import fit_lexicon, score_toxicity
from airsentinel.session import work_folder
from airsentinel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the lexicon learned from the labels calls toxic."""
    lexicon = fit_lexicon(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, lexicon, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the lowest id of each group of near copies; rows without an id
    or without words are in no group and stay, repeated ids count as copies."""
    groups = shingle_components(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    found = contained_items(docs, read_table(spark, tables_dir, "benchmark"), found_col="_items")
    return found.where(F.size("_items") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; n_chars follows the new text."""
    cleaned = redact_documents(docs, fit_spans())
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and their text as a check that nothing was lost."""
    return encode_documents(docs, default_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, under a new folder of the session's work folder."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
