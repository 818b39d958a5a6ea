"""From raw documents to a training mix, one operator after another.

Every stage takes the session, the documents that the stage before it kept and the folder of
the tables, and returns a DataFrame. ``run`` writes each result to the session's shared
folder and reads it back, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, line_dedup, mixing, near_duplicates, quality_model
from rivulet.sources.tables import table_path
from rivulet.workspace import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the grading model takes for good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality_model.graded(docs, quality_model.ratings_of(labels)).where("_selected").select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source prints on many of its documents."""
    done = line_dedup.without_boilerplate(docs, F.col("source"), F.col("text"))
    changed = {"text": F.col("_kept"), "n_chars": F.when(F.col("_removed") > 0, F.length("_kept")).otherwise(F.col("n_chars")).cast("long")}
    return done.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.with_leaks(docs, benchmark).where(F.size("_leaks") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
