import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from leadloom.llm import tokenizer
from leadloom.llm.bpe import decode_documents, encode_documents, encode_shared_chunks
from leadloom.llm.slabs import Slabs
from leadloom.llm.tokenizer import Codec, SharedTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    encode_with_reference_tokenizer,
    generate_prose,
    get_vocabulary_path,
    add_conflicting_columns,
)
from tests.support import assert_rows, records


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "A",
        "é",
        "Σ",
    ]
    fragments += ["İ", "ing", "12", ".", "!", "😀", "<|endoftext|>", "<|", "“"]
    fragments += ["\u0301", "J\u030c", "\u1100", "\u1161"]
    return ["".join(rng.choices(fragments, k=150)) for _ in range(60)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = get_vocabulary_path(name)
    base = generate_prose(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(),
        base.replace(" ", ""),
        " " * 500,
        "a" * 3000,
    ] * 2
    texts += [replace_random_words(base, seed, seed % 5) for seed in range(30)] + [
        generate_prose(2, 50_000) + base
    ]
    docs = [*enumerate(texts), (None, base), (3, base), (3, base)]
    token_ids = encode_with_reference_tokenizer(path, [text for _, text in docs])
    decoded = Tokenizer.from_file(path).decode_batch(
        token_ids, skip_special_tokens=False
    )
    docs_df = add_conflicting_columns(documents(spark, docs), "ids slab chunk")
    result = encode_documents(docs_df, path, chunk_bytes=40, decoded=True)
    doc_ids = [doc_id for doc_id, _ in docs]
    assert_rows(result, zip(doc_ids, token_ids, decoded))
    assert_rows(decode_documents(result, path), zip(doc_ids, decoded))


def test_repairs_chunk_boundaries_when_merges_cross_spaces(spark, tmp_path):
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("b", "a "),
        ("a a ", "a a "),
        (" ", "b"),
        (" b", " b"),
    ]
    tokens = ["a", "b", " ", *(left + right for left, right in merges)]
    path = str(tmp_path / "across_spaces.json")
    Tokenizer(models.BPE({token: i for i, token in enumerate(tokens)}, merges)).save(
        path
    )
    rng = random.Random(1)
    passage = "".join(
        rng.choice(["a ", "b ", "ba "]) * rng.randint(1, 9) for _ in range(400)
    )
    texts = [passage[start:] for start in range(12)]
    result = encode_documents(
        documents(spark, list(enumerate(texts))), path, chunk_bytes=48
    )
    assert_rows(result, enumerate(encode_with_reference_tokenizer(path, texts)))


def test_reuses_shared_chunks_regardless_of_offset(spark):
    passage = generate_prose(3, 2000)
    docs = [(i, f"{generate_prose(10 + i, 5 + i)} {passage}") for i in range(4)] + [
        (9, generate_prose(4, 2000))
    ]
    shared_tokenizer = SharedTokenizer(spark, get_vocabulary_path())
    chunks = records(
        encode_shared_chunks(Slabs(documents(spark, docs)), shared_tokenizer, 256)
    )
    reused_bytes = sum(chunk.length * len(chunk.starts) for chunk in chunks)
    assert 0.85 < reused_bytes / (4 * len(passage.encode())) <= 1


def test_codec_ignores_truncation_and_handles_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 20_000)
    config = json.loads(Path(get_vocabulary_path()).read_text(encoding="utf-8"))
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    codec = Codec(json.dumps(config))
    texts = [generate_prose(seed, 300) for seed in range(8)]
    encoded = [codec.encode(pa.array([text]))[0].as_py() for text in texts]
    assert encoded == encode_with_reference_tokenizer(get_vocabulary_path(), texts)


def test_handles_empty_input_and_invalid_token_ids(spark):
    assert encode_documents(documents(spark, []), get_vocabulary_path()).count() == 0
    rows = [(1, None), (2, []), (None, [0, None, -4, 99_999, 49_407])]
    edge_case_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    expected = [(1, ""), (2, ""), (None, "! <|endoftext|>")]
    assert_rows(decode_documents(edge_case_df, get_vocabulary_path()), expected)
