"""Test the pipeline end to end on a corpus that exercises every stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.runtime.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    rng = random.Random(23)
    texts = {doc_id: generate_text(rng, 25) for doc_id in range(40)}
    clean_ids = set(texts)
    footer = "All rights reserved."
    texts[0] += f"\n{footer}"
    texts[1] += f"\n{footer.upper()}"
    low_quality_id = 50
    duplicate_id = 51
    rewrapped_id = 52
    texts[low_quality_id] = "$$$ ".join(generate_text(rng, 9).split())
    texts[duplicate_id], texts[rewrapped_id] = texts[2], texts[3].replace("\n", " ")
    rows = [(n, text, "aa", f"source {n % 2}", len(text)) for n, text in texts.items()]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = []
    for _, step in corpus_pipeline.STAGES:
        docs = materialize(step(spark, docs, str(tmp_path)))
        results.append(to_tuples(docs))
    quality_filtered, line_deduped, doc_deduped, mixed, _ = results

    assert {row[0] for row in quality_filtered} == clean_ids | {
        duplicate_id,
        rewrapped_id,
    }
    texts[1] = texts[1].removesuffix(f"\n{footer.upper()}")
    expected = {(n, texts[n], len(texts[n])) for n in clean_ids | {rewrapped_id}}
    assert {
        (doc_id, text, length) for doc_id, text, *_, length in line_deduped
    } == expected
    assert {row[0] for row in doc_deduped} == clean_ids
    assert set(mixed) < set(doc_deduped)
    source_counts = Counter(row[3] for row in mixed)
    assert 1.7 < source_counts["source 1"] / source_counts["source 0"] < 2.3

    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    copies = Counter(row[0] for row in mixed)
    assert dict(to_tuples(packed)) == {
        n: count * len(ids_of(texts[n])) for n, count in copies.items()
    }


def test_drops_documents_left_too_short_by_line_dedup(spark):
    rng = random.Random(32)
    shared_line = " ".join(generate_words(rng, 30))
    unique_lines = {size: " ".join(generate_words(rng, size)) for size in (19, 20)}
    texts = {0: shared_line, 1: None, 2: "short"} | {
        n: f"{shared_line}\n{text}" for n, text in unique_lines.items()
    }
    result = corpus_pipeline.drop_repeated_lines(
        spark, create_documents_df(spark, texts), ""
    )
    assert_rows_equal(
        result, [(0, shared_line), (1, None), (2, "short"), (20, unique_lines[20])]
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    spark.range(6).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "stages"
    started_stages = []

    def filter_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return materialize(docs).filter("doc_id % 2 = 0")

    def fail_once_while_writing(spark, docs, sf_dir):
        started_stages.append("positive")
        return docs.filter(
            f"assert_true({len(started_stages)} > 2 OR doc_id < 4) IS NULL AND doc_id > 0"
        )

    stages = [("even", filter_even_ids), ("positive", fail_once_while_writing)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == ["even"]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)), [(2,), (4,)]
    )
    assert started_stages == ["even", "positive", "positive"]
