"""The corpus pipeline over a small made-up corpus with planted faults, and each stage over odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("lan", "der", "vik", "mos", "pel", "gra", "tin")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def written(spark, folder, docs, labels, benchmark):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_run_in_order_and_take_effect(spark, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "line dedup", "near-duplicate removal", "benchmark decontamination", "source mixing"]
    rng = random.Random(1)
    items = [(i, prose(rng, 20)) for i in range(3)]
    docs = [(i, f"Site menu entry\n{prose(rng, 60)}", "a" if i % 3 else "b") for i in range(300)]
    toxic = [(1000 + i, f"{prose(rng, 30)} zubble kram {prose(rng, 30)}", "a") for i in range(150)]
    copies = [(2000 + i, docs[7][1], "a") for i in range(20)]
    leaks = [(3000 + i, f"{prose(rng, 30)} {items[i][1]} {prose(rng, 30)}", "b") for i in range(3)]
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(1000 + i, 0, 1) for i in range(0, 150, 2)]
    root = written(spark, tmp_path, docs + toxic + copies + leaks, labels, items)
    got = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in got}
    assert not kept & {i for i, *_ in toxic} and not kept & {i for i, *_ in leaks}
    assert len(kept & {7, *(i for i, *_ in copies)}) <= 1
    assert len(kept) > 200 and not any("Site menu" in r.text for r in got)
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("odd", [True, False])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, odd):
    rows = [(1, None, "a"), (2, "", None), (None, "one two", "b"), (3, "x", "a"), (3, "x", "a"), (4, "word " * 20_000, None)]
    root = written(spark, tmp_path, rows if odd else [], [(1, None, None), (3, 1, 0)] if odd else [], [(None, None), (1, "")] if odd else [])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        assert name == "source mixing" or found.columns == docs.columns
        assert found.count() <= 3 * len(rows) * odd
