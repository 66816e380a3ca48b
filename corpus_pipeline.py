"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before kept and the
folder of the other tables. All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, language, packing, secrets, simhash
from larder.llm.common import read_documents, small_side, stored
from larder.session import cut_lineage


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return documents.join(small_side(rejected.select("doc_id"), row_bytes=8), "doc_id", "left_anti").select(*documents.columns)


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and name the main language of texts whose ``lang`` is missing.

    Texts in several languages stay, and every text does, as it is, if no language can be learned.
    """
    model = language.fit(documents)
    if not model[0]:
        return documents
    found = cut_lineage(language.identify(documents, model).select("doc_id", "lang_pred"))
    unnamed = found.join(documents.where("lang is null").select("doc_id"), "doc_id")
    named = documents.join(small_side(unnamed, row_bytes=16), "doc_id", "left").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return _without(named.select(*documents.columns), found.where(F.col("lang_pred") == language.UNKNOWN))


def one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates. Null and wordless texts are alike."""
    return _without(documents, simhash.near_duplicates(documents).where("doc_id <> component_id"))


def unseen_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark; null and empty texts repeat none."""
    found = decontaminate.benchmark_matches(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(documents, found.where(decontaminate.contaminated()))


def redacted(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mask secrets; every document stays, null and empty texts as they are."""
    return secrets.redact(documents).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences; a null or empty text is its end mark alone."""
    return packing.pack_table(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", unseen_benchmarks),
    ("secrets", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's ``documents``; each result is stored before the next stage reads it."""
    documents = read_documents(spark, folder)
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
