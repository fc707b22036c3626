from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_packed,
    documents,
    replace_random_words,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, records

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, kept string, secrets int"
)


def test_each_stage_applies_changes_and_preserves_clean_documents(spark, tmp_path):
    footer = "\nSubscribe to the newsletter today"
    base = generate_prose(1, 150)
    # The password is synthetic.
    texts = {
        1: base,
        2: replace_random_words(base, 1, 1),
        3: "too short",
        4: None,
        5: generate_prose(2, 60).upper(),
        6: generate_prose(3, 60) + footer,
        7: generate_prose(4, 60) + footer,
        8: generate_prose(5, 60) + footer,
        9: generate_prose(6, 60) + " password=madeup123 and so on",
        None: generate_prose(7, 5000),
    }
    rows = [(i, text, None, len(text or ""), "own", 7) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    changes = [
        {3: None, 4: None, 5: None},
        {6: generate_prose(3, 60), 7: generate_prose(4, 60)},
        {2: None},
        {9: generate_prose(6, 60) + " [REDACTED] and so on"},
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES, changes):
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))
        assert result.schema == docs.schema
        texts, docs = {i: text for i, text in (texts | change).items() if text}, result
        assert_rows(
            docs, [(i, text, None, len(text), "own", 7) for i, text in texts.items()]
        )
    assert_packed(
        corpus_pipeline.STAGES[-1][1](spark, docs, ""), list(texts.items()), 4096
    )


def test_pipeline_runs_on_sample_corpus(spark, data_root):
    pieces = records(corpus_pipeline.run(spark, str(data_root / "sf0.001")))
    assert 120 < len({piece.doc_id for piece in pieces}) < 200
    assert all(len(piece.ids) == piece.length for piece in pieces)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    spark.range(4).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))

    def make_stages(**id_exprs):
        def make_stage(id_expr):
            return lambda spark, docs, data_dir: docs.selectExpr(f"{id_expr} AS doc_id")

        return [(name, make_stage(id_expr)) for name, id_expr in id_exprs.items()]

    failing_expr = "if(doc_id = 13, raise_error('made-up outage'), doc_id)"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages(first="doc_id + 10", second=failing_expr)
    )
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages(first="-1", second="doc_id * 2")
    )
    resumed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(resumed, [(20,), (22,), (24,), (26,)])


def test_resume_rejects_changed_input_files_or_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out"))
    spark.range(4).write.parquet(str(tmp_path / "documents.parquet"))
    run()
    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="in: packing"
    ):
        patch.setattr(corpus_pipeline, "SEQUENCE_TOKENS", 512)
        run()
    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(FileExistsError, match="in: input"):
        run()


def test_each_stage_handles_null_empty_and_duplicate_rows(spark):
    text = generate_prose(1, 30)
    shared = generate_prose(2, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, shared),
        (5, f"{shared}\nhi"),
        (6, shared),
    ]
    expected = [
        rows[2:],
        [(3, text), (3, text), (6, shared)],
        [(1, None), (2, ""), (3, text), (4, shared)],
        [(1, ""), *rows[1:]],
    ]
    docs = add_conflicting_columns(documents(spark, rows), "row secrets is_doubtful")
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        assert_rows(result.select("doc_id", "text"), expected_rows)
    assert_packed(corpus_pipeline.pack_sequences(spark, docs, ""), rows, 4096)


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
