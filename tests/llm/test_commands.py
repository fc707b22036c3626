"""CLI tests. All texts, including the password and insults, are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadloom.llm.__main__ import main
from tests.llm.support import (
    encode_with_reference_tokenizer,
    generate_prose,
    get_vocabulary_path,
)


@pytest.fixture
def stored(tmp_path_factory):
    def write_parquet(**columns) -> str:
        path = tmp_path_factory.mktemp("input") / "rows.parquet"
        pq.write_table(pa.table(columns), path)
        return str(path)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(command: str, path: str, *options: str) -> dict[str, list]:
        output = tmp_path_factory.mktemp("output") / command
        main([command, path, str(output), *options])
        table = pq.read_table(output)
        return table.sort_by(table.column_names[0]).to_pydict()

    return run_command


def test_cleaning_commands(run, stored):
    text = generate_prose(1, 40)
    docs = stored(doc_id=[1, 2, 3], text=[text, text, "my password=madeup123"])
    assert run("quality", docs)["kept"] == [True, True, False]
    assert run("redact", docs)["text"] == [text, text, "my [REDACTED]"]
    assert run("passages", docs)["text"] == [text, "", "my password=madeup123"]
    assert run("near-duplicates", docs)["doc_id"] == [1, 3]


def test_lines_command_deduplicates_against_earlier_batches(run, stored, tmp_path):
    footer = "Subscribe to the newsletter today"
    index_args = ("--index", str(tmp_path))
    first_batch = stored(doc_id=[2, 3], text=[footer, footer])
    assert run("lines", first_batch, *index_args)["n_dropped"] == [0, 0]
    assert run("lines", stored(doc_id=[1], text=[f"own\n{footer}"]), *index_args)[
        "text"
    ] == ["own"]


def test_saved_toxicity_model_scores_new_documents(run, stored, tmp_path):
    ids = list(range(80))
    model_args = ("--model", str(tmp_path))
    docs = stored(
        doc_id=ids, text=[generate_prose(i, 8) + " idiots" * (i % 2) for i in ids]
    )
    run(
        "toxicity",
        docs,
        *model_args,
        "--labels",
        stored(doc_id=ids, toxic=[i % 2 for i in ids]),
    )
    new_docs = stored(doc_id=[1, 2], text=["good morning", "you idiots"])
    assert [
        score > 0.7 for score in run("toxicity", new_docs, *model_args)["score"]
    ] == [False, True]


def test_encode_decode_and_pack_commands(run, stored):
    docs = stored(doc_id=[1], text=["good morning"])
    tokenizer_args = ("--tokenizer", get_vocabulary_path())
    ids = encode_with_reference_tokenizer(get_vocabulary_path(), ["good morning"])
    assert run("encode", docs, *tokenizer_args)["ids"] == ids
    assert (
        "morning"
        in run("decode", stored(doc_id=[1], ids=ids), *tokenizer_args)["decoded"][0]
    )
    assert run("pack", docs, *tokenizer_args, "--end-id", "7")["ids"] == [[*ids[0], 7]]


def test_chats_command(run, stored):
    turns = stored(conv_id=[1], turn=[0], role=["user"], text=["hi"])
    assert run("chats", turns)["text"] == ["<|im_start|>user\nhi<|im_end|>"]


def test_search_command(run, stored):
    vectors = stored(vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.9, 0.1], [0.0, 1.0]])
    assert run("search", vectors, "--queries", vectors, "--top", "1")["vec_id"] == [
        2,
        1,
        2,
    ]


def test_embedding_grouping_hard_negative_and_whitening_commands(run, stored, tmp_path):
    embeddings = [[1.0, 0.0], [0.99, 0.1], [0.9, 1.0]]
    vectors = stored(vec_id=[1, 2, 3], label=[0, 0, 1], embedding=embeddings)
    assert run("near-embeddings", vectors)["component_id"] == [1, 1, 3]
    assert run("hard-negatives", vectors, "--queries", vectors)["negative_id"][0] == 3
    whitened = run("whiten", vectors, "--model", str(tmp_path), "--fit", "1")
    assert run("whiten", vectors, "--model", str(tmp_path)) == whitened
