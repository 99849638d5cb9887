"""All stages of the corpus pipeline on small made-up tables with odd rows."""

import os

import pytest

import corpus_pipeline

PROSE = "the {} house stood at the end of a long road where nobody had lived for years and the {} garden grew wild around it"
ITEM = "which of these nine planets is the largest one that moves around our sun today"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows):
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS),
        "labels": spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(200, 280)] + [(None, 1, 0), (999, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_decisions_of_every_stage_take_effect(spark, scratch):
    odd = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n", "en", None, 2), (3, "one", "en", "a", 3)]
    copies = [(i, PROSE.format("old", "big") + " today" * (i == 12), "en", "a", None) for i in range(10, 14)]
    leaked = [(20, f"Someone asked: {ITEM}?", "en", "b", None)]
    # Made up for the test: a fourth of the labelled documents hold a word that only toxic ones have.
    learned = [(i, " ".join(f"w{i * k % 997}" for k in range(1, 40)) + (" grumbleton" if i % 4 == 0 else ""), "en", "ab"[i % 2], None) for i in range(200, 280)]
    write_tables(spark, scratch, [*odd, *copies, *leaked, *learned, learned[1], learned[1]])
    found = corpus_pipeline.run(spark, scratch)
    assert set(found.columns) >= {"doc_id", "text", "lang", "source", "n_chars", "shard"}
    rows = found.collect()
    kept = {r.doc_id for r in rows}
    assert all(0 <= r.shard < corpus_pipeline.SHARDS for r in rows)
    assert len(kept & {10, 11, 12, 13}) <= 1 and 20 not in kept
    assert not any("grumbleton" in (r.text or "") for r in rows)
    assert len(kept & {i for i in range(200, 280) if i % 4}) > 30


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (1, None, None, None, None)]])
def test_tables_without_text_pass_through(spark, scratch, rows):
    write_tables(spark, scratch, rows)
    assert corpus_pipeline.run(spark, scratch).where("text != ''").count() == 0
