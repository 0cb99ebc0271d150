from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars bigint"


def write_tables(spark, data_dir: Path, rows: list, labels: list) -> str:
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "score",
        "is_toxic",
        "kept",
        "copies",
        "length",
    )
    pq.write_table(docs_df.toArrow(), data_dir / "documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    pq.write_table(labels_df.toArrow(), data_dir / "labels.parquet")
    return str(data_dir)


def test_resumes_after_failure_and_applies_every_stage_to_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    # Nonsense words stand in for toxic terms.
    texts = [
        generate_text(n, 60, ("aa", "bb")[n % 2]) + " grobble snark" * (n % 5 == 0)
        for n in range(100)
    ]
    rows = [
        (n, text, ("aa", "bb")[n % 2], ("x", "y", None)[n % 3], len(text))
        for n, text in enumerate(texts)
    ]
    unknown_language = [
        (100, None, None, None, None),
        (101, "", "aa", "x", 0),
        (102, "这是别的语言" * 9, None, "x", 54),
    ]
    duplicates = [
        rows[1],
        (103, texts[2], None, "x", 0),
        (104, texts[3] + " more", None, "y", 0),
    ]
    edge_cases = [
        (None, generate_text("no id", 60), None, "x", None),
        (105, generate_text("long", 4000), None, "z", None),
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(70)]
    data_dir = write_tables(
        spark, tmp_path, rows + unknown_language + duplicates + edge_cases, labels
    )
    out_dir = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("near_dedup", lambda *_: 1 / 0)],
        )
        corpus_pipeline.run(spark, data_dir, str(out_dir))
    (out_dir / "near_dedup/attempt-0000").mkdir(parents=True)
    layout = corpus_pipeline.run(spark, data_dir, str(out_dir)).collect()
    assert [
        len(list((out_dir / name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 2, 1, 1]

    stage_outputs = [
        pq.read_table(max((out_dir / name).iterdir()))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        tuple(output.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs
    )
    known_language, non_toxic, deduplicated, mixed = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )
    assert known_language == Counter(row[0] for row in rows + duplicates + edge_cases)
    assert known_language - non_toxic == Counter(
        range(0, 100, 5)
    ) and non_toxic - deduplicated == Counter([1, 103, 104])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert Counter(piece.doc_id for piece in layout if piece.piece == 0) == mixed


def test_clean_sample_documents_pass_both_filters(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs_df = stage(spark, docs_df, medium_dir)
    clean_ids = (
        pd.read_parquet(f"{medium_dir}/labels.parquet")
        .query("quality == 1 and toxic == 0")
        .doc_id
    )
    assert clean_ids.isin(docs_df.toPandas().doc_id).mean() > 0.99


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
