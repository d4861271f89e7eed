"""End-to-end tests for the five-stage corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ratehouse.llm.frames import StagingTables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_rows

METADATA_SCHEMA = "lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark, datasets):
    source_rows = read_rows(datasets["small"], "documents")
    words = " ".join(row["text"] for row in source_rows if row["lang"] == "en").split()
    first_text, second_text = (
        " ".join(random.Random(seed).choices(words, k=300)) for seed in (1, 2)
    )
    # Synthetic cases: no letters, non-Latin script, exact duplicate, shared line, duplicate with different line breaks.
    injected_texts = {
        9001: "12 34 !!",
        9002: "совсем другой язык",
        9003: first_text,
        9004: first_text,
        9005: f"{first_text}\n{second_text}",
        9006: first_text.replace(" ", "\n", 151).replace("\n", " ", 150),
    }
    rows = [tuple(row.values()) for row in source_rows + source_rows[:2]]
    rows += [
        (doc_id, text, None, "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    docs_df = documents(spark, rows, METADATA_SCHEMA)
    results = []
    input_dtypes = docs_df.dtypes
    with StagingTables(spark) as staging:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = staging.hold(stage(spark, docs_df, datasets["small"]))
            results.append(docs_df.collect())

    filtered, line_deduped, near_deduped, resampled, packed = results
    remaining_ids = [
        {row.doc_id for row in result} & set(injected_texts)
        for result in (filtered, line_deduped, near_deduped)
    ]
    assert remaining_ids == [{9003, 9004, 9005, 9006}, {9003, 9005, 9006}, {9003, 9005}]
    assert {row.doc_id for row in filtered} >= {row["doc_id"] for row in source_rows}
    assert [(row.text, row.n_chars) for row in line_deduped if row.doc_id == 9005] == [
        (second_text, len(second_text))
    ]
    words_before, words_after = (
        sum(len(row.text.split()) for row in result)
        for result in (near_deduped, resampled)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in resampled
    )


def test_jvm_only_stages_use_no_python_udfs(spark, datasets, monkeypatch):
    plans, original_hold = [], StagingTables.hold

    def capture_plan(staging, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_hold(staging, df)

    monkeypatch.setattr(StagingTables, "hold", capture_plan)
    docs_df = spark.read.parquet(f"{datasets['small']}/documents.parquet")
    with StagingTables(spark) as staging:
        for stage in (
            corpus_pipeline.remove_repeated_lines,
            corpus_pipeline.resample_sources,
        ):
            staging.hold(stage(spark, docs_df, datasets["small"]))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if keyword in "".join(plans)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], METADATA_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns[:7] == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
