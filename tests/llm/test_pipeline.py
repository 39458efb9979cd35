"""The corpus pipeline over a small corpus made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from wearlytics.session import run_dir


def test_every_stage_takes_effect(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    item = text(30)
    good = {i: text(rng.randint(100, 300)) for i in range(60)}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in good.items()]
    rows += [(100, good[7], "en", "s0", 1), (101, good[7], None, None, None), (102, "short", "en", "s0", 5), (103, None, None, None, None)]
    rows += [(104, f"{text(50)} {item} {text(50)}", "en", "s1", 1)]
    folder = run_dir(spark, "test-pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = run_dir(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(out)
        columns, docs = docs.columns, spark.read.parquet(out)
        assert name == "token ids" or docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == [*range(60), 100, 101, 104]
    assert kept[1] == [*range(60), 104]
    assert kept[2] == [*range(60)]
    assert set(kept[3]) <= set(range(60)) and len(kept[3]) > 30
    assert kept[4] == kept[3]

    again = corpus_pipeline.run(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, docs.collect()))


DDL = "doc_id long, text string, lang string, source string, n_chars long"


def _through_all_stages(spark, rows):
    """The rows after each stage; none of the texts is real."""
    folder = run_dir(spark, "test-pipeline")
    spark.createDataFrame(rows, DDL).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(0, "one two three four five six seven")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        out = run_dir(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        results.append(docs.collect())
    return results


def test_missing_and_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    texts = [text(120) for _ in range(40)]
    dirty = f"{text(40)} one two three four five six seven {text(40)}"
    rows = [(None if i % 2 else 5, t, "en", "s", 1) for i, t in enumerate(texts)]
    # Copies, and a benchmark passage, under ids that other rows share.
    rows += [(5, texts[0], "en", "s", 1), (None, texts[1], "en", "s", 1), (None, dirty, "en", "s", 1)]
    kept = _through_all_stages(spark, rows)
    assert len(kept[0]) == 43
    assert sorted(r.text for r in kept[1]) == sorted([*texts, dirty])
    assert sorted(r.text for r in kept[2]) == sorted(texts)
    # The only source is asked for all its words once.
    assert sorted(r.text for r in kept[3]) == sorted(texts)
    assert sorted(r.doc_id or 0 for r in kept[4]) == [0] * 20 + [5] * 20


def test_an_empty_table_passes_through(spark):
    assert _through_all_stages(spark, []) == [[]] * 5
