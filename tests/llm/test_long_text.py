"""Test the text operators on a multi-megabyte document that exceeds a task's slice size."""

import numpy as np
import pytest

from leadloom.llm import queries
from leadloom.llm.arrays import SLICE_BYTES
from leadloom.llm.toxicity import TrainingConfig, fit_texts, score_toxicity
from tests.llm import plain
from tests.llm.support import (
    assert_packed,
    documents,
    encode_with_reference_tokenizer,
    generate_prose,
    get_vocabulary_path,
)
from tests.support import assert_rows, collect_sorted_rows

# The content to detect is at the very end of the document. The password and insults are synthetic.
TAIL_TEXT = "password=madeup123 " + " ".join(["idiots"] * 2000)
BODY = "\n".join(
    f"{i:040x} {generate_prose(i, 4)}".replace("0", "x") for i in range(70_000)
)
DOCS = [(1, TAIL_TEXT), (2, f"{BODY}\n{TAIL_TEXT}"), (3, TAIL_TEXT)]


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    assert len(BODY) > SLICE_BYTES
    data_dir = tmp_path_factory.mktemp("long")
    documents(spark, DOCS).write.parquet(f"{data_dir}/documents.parquet")
    return lambda query: query(spark, str(data_dir))


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.secret_spans, "spans", f"assign:{len(BODY) + 1}:{len(BODY) + 19}"),
        (queries.shared_line_removal, "kept_sha256", plain.sha256(BODY)),
        (queries.repeated_passage_removal, "n_removed", len(TAIL_TEXT)),
        (queries.near_duplicate_groups, "n_shingles", 5 * 70_000 + 2),
        (queries.quality_verdicts, "n_repeat_words", 2000),
    ],
)
def test_queries_process_end_of_long_text(result_of, query, column, expected):
    assert_rows(result_of(query).where("doc_id = 2").select(column), [(expected,)])


def test_long_text_is_encoded_and_packed_without_truncation(result_of):
    ids = encode_with_reference_tokenizer(
        get_vocabulary_path(), [text for _, text in DOCS]
    )
    digests = [(plain.sha256(" ".join(map(str, token_ids))),) for token_ids in ids]
    assert_rows(result_of(queries.token_digests).select("ids_sha256"), digests)
    assert_packed(result_of(queries.sequence_layout), DOCS, queries.SEQUENCE_TOKENS)


def test_long_text_is_scored_by_most_toxic_passage(spark):
    training_texts = [generate_prose(i, 8) + " idiots" * (i % 2) for i in range(80)]
    model = fit_texts(training_texts, np.arange(80) % 2, TrainingConfig())
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, [(1, BODY), DOCS[1]]), model)
    )
    assert [score > 0.7 for _, score in scores] == [False, True]
