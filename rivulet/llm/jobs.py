"""The text jobs: each applies one operator, with its production settings, to a whole table.

Every function takes the session and the folder that holds the tables (``documents.parquet``
and so on) and returns one DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    decontamination,
    hard_negatives,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    quotes,
    repeated_spans,
    token_alignment,
    url_filter,
)
from rivulet.sources.tables import table_path
from rivulet.workspace import stored

# Host, path and verdict of the rules for web pages.
PAGE_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules (host, path, verdict)
"""


def reference_sql(name: str) -> str:
    """DuckDB SQL beside this module that states the result of job ``name`` on its own."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each one, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_report(_table(spark, root, "documents"))


def page_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page without the lines that its host prints on many pages."""
    pages = _table(spark, root, "pages")
    done = line_dedup.without_boilerplate(pages, line_dedup.host(F.col("url")), line_dedup.html_lines(F.col("html")))
    return done.select("page_id", line_dedup.host(F.col("url")).alias("host"), F.col("_lines").alias("n_lines"),
                       F.col("_removed").alias("n_removed"), F.col("_kept").alias("text"))


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``tokenizers`` is the folder of their files on every machine, ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = _table(spark, root, "documents").select("doc_id", "text")
    blocks = token_alignment.token_blocks(docs, *paths)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    texts = token_alignment.aligned_texts(blocks, *paths).select("*", digest).drop("groups")
    measures = stored(texts.join(token_alignment.counted_texts(blocks, *paths), "text_id"), "token-measures")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return token_alignment.with_measures(docs, measures).select(
        "doc_id", *[F.coalesce(f"_tokens.{c}", F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("_tokens.groups_sha256", F.lit("")).alias("groups_sha256"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether a crawl may use each web page, by ``PAGE_RULES`` and the words of its host."""
    judged = url_filter.with_verdicts(_table(spark, root, "pages"), spark.sql(PAGE_RULES))
    return judged.select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_rules.judged(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("long").alias("clean_chars"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its number of edits."""
    found = decontamination.with_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("_leaks"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected as good."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    done = quality_model.graded(docs, quality_model.ratings_of(labels))
    return done.select("doc_id", F.col("_grade").alias("expected_grade"), F.get("_tails", F.lit(0)).alias("p_not_toxic"),
                       F.get("_tails", F.lit(1)).alias("p_good"), F.col("_selected").alias("selected"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = personal_data.with_personal_data(_table(spark, root, "documents"))
    return found.select("doc_id", "_pii.n_email", "_pii.n_ip", "_pii.n_card", "_pii.n_phone",
                        F.sha2("_pii.base", 256).alias("base_sha256"), "_pii.spans")


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 200 bytes found more than once go."""
    done = repeated_spans.without_repeated_spans(_table(spark, root, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to, named by its smallest id."""
    return near_duplicates.with_classes(_table(spark, root, "documents")).select(
        "doc_id", F.coalesce("_class", "doc_id").alias("class_id"))


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Messages (message_id, channel, sent, text) in reply order, without their quotes."""
    return quotes.linked(messages).select(
        F.col("_conversation").alias("conversation_id"), F.col("_depth").alias("depth"), "message_id",
        F.col("_parent").alias("parent_id"), "channel", "sent", F.col("_own").alias("text"))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file (doc_id, path, text), found in its text or inherited."""
    return licenses.with_licences(files).select(
        "doc_id", "path", F.col("_licence").alias("licence"), F.col("_cosine").alias("cosine"),
        F.col("_from").alias("found_in"))


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector (vec_id, embedding, label)."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
