"""Tests for the pipeline from raw documents to training sequences, validating each stage against its input."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.support import stored, with_conflicting_columns, words
from tests.llm.test_packing import expected_pieces

NO_TEXT, NO_LETTER, ORIGINAL, REWRAPPED, LEAK, IN_LINES, ONE_LINE_CHANGED, FIRST_KEY = (
    range(1000, 1008)
)


def run_pipeline(spark, data_dir, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))
    return [
        rows,
        *(
            pq.read_table(data_dir / "stages" / name).to_pylist()
            for name, _ in corpus_pipeline.STAGES
        ),
    ]


@pytest.fixture(scope="module")
def schema(small_dir):
    conflicting_fields = [
        pa.field(name, pa.string())
        for name in ("score", "removed_lines", "secrets", "original", "document")
    ]
    return pa.schema(
        [*pq.read_schema(f"{small_dir}/documents.parquet"), *conflicting_fields]
    )


def get_texts_by_id(rows):
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


def unpack_sequences(sequences):
    """Yield the document ID, piece index and token ID bytes of each packed piece."""
    for row in sequences:
        assert 0 < len(row["ids"]) <= 4 * 1024
        piece_token_ids = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        yield from zip(
            row["doc_ids"], row["pieces"], (ids.tobytes() for ids in piece_token_ids)
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    text = " ".join(words(0, 40))
    long_text = "\n".join(words(1, 60_000))
    empty_text_rows = [(1, None, None), (2, "", "en"), (None, None, "en")]
    duplicate_text_row = (7, text, None)
    input_rows = [
        *empty_text_rows,
        (3, text, "en"),
        (3, text, "en"),
        (3, "another text", None),
        (None, long_text, "en"),
        duplicate_text_row,
    ]
    df = spark.createDataFrame(
        input_rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    with_conflicting_columns(df, "lines", "key", "ids", "current").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    if name == "best_fit_packing":
        expected = [
            (*piece[:2], piece[4])
            for doc_id, text, _ in input_rows
            for piece in expected_pieces(doc_id, text)
        ]
        assert Counter(unpack_sequences(result_df.collect())) == Counter(expected)
    else:
        dropped = {
            "language_id": empty_text_rows,
            "line_dedup": [duplicate_text_row],
            "jaccard_join": [duplicate_text_row],
            "secret_scan": [],
        }[name]
        assert result_df.columns == docs_df.columns
        assert Counter(tuple(row)[:3] for row in result_df.collect()) == Counter(
            input_rows
        ) - Counter(dropped)


def test_empty_corpus_returns_no_rows_at_every_stage(spark, schema, tmp_path):
    assert run_pipeline(spark, tmp_path, [], schema) == [[]] * 6


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def append_name(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                "string(raise_error('stopped'))"
                if name in failing_stages
                else f"' {name}'"
            )
            return docs.selectExpr(f"concat(text, {suffix}) AS text")

        return name, append_name

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first"), make_stage("second"), make_stage("third")],
    )
    pq.write_table(pa.table({"text": ["given"]}), tmp_path / "documents.parquet")
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/one")
    failing_stages.clear()
    resumed_df = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/two", resume_from=f"{tmp_path}/one"
    )
    assert [row.text for row in resumed_df.collect()] == ["given first second third"]
    assert (
        corpus_pipeline.run(
            spark, str(tmp_path), resume_from=f"{tmp_path}/two"
        ).collect()
        == resumed_df.collect()
    )
    assert started_stages == ["first", "second", "second", "third"]
    with pytest.raises(FileNotFoundError, match="no finished stage"):
        corpus_pipeline.run(spark, str(tmp_path), resume_from=f"{tmp_path}/mistyped")


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "secret_scan").mkdir()
    (tmp_path / "secret_scan" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="secret_scan"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert [path.name for path in tmp_path.rglob("*")] == ["secret_scan", "notes.txt"]
