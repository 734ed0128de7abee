"""Preparing a document table for training: drop what is of low quality or in no clear
language, keep one of each group of near copies, and pack the rest into sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return
the columns of ``docs``.  ``run`` writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import jobs, languages, near_duplicates, quality_rules, text_measures
from meterflow.runtime import materialize, new_work_dir
from meterflow.tables import table_path


def _apart(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns under names that no operator uses."""
    return docs.select("text", *(docs[c].alias(f"kept_{c}") for c in docs.columns if c != "text"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*("text" if c == "text" else rows[f"kept_{c}"].alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, whose cutoffs the labels prove."""
    measured = materialize(text_measures.measure_texts(_apart(docs)), f"{new_work_dir(spark, 'quality')}/measured")
    known = measured.select(F.col("kept_doc_id").alias("doc_id"), *text_measures.MEASURES)
    cutoffs = quality_rules.choose_cutoffs(known, spark.read.parquet(table_path(tables_dir, "labels")))
    return _together(measured.filter(quality_rules.keeps(cutoffs)), docs.columns)


def keep_clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or with no language clearly ahead."""
    found = languages.identify_languages(_apart(docs), languages.learn_dictionaries(docs))
    return _together(found.filter("lang_accepted"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS, new_work_dir(spark, "simhash"))
    return near_duplicates.drop_near_duplicates(docs, groups)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return jobs.packed_sequences(spark, tables_dir, docs)


STAGES = [("quality rules", keep_good_quality), ("language", keep_clear_language), ("near copies", keep_one_of_near_copies), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
