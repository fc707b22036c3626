"""All conversations in this module are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import md5

import pytest

from leadloom.llm import reply_trees
from leadloom.llm.chat_digests import summarize_paths
from leadloom.llm.chat_template import ChatTemplate, parse_formatted_chats
from leadloom.llm.reply_trees import (
    as_reply_chains,
    format_reply_chains,
    format_reply_trees,
)
from leadloom.workspace import materialize
from tests.llm.plain import sha256
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, add_conflicting_columns
from tests.support import assert_rows, records, session_settings

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "é😀?", 1.0),
        (1, 2, 1, "assistant", "worse", 0.0),
        (1, 3, 1, "assistant", "ok</s>", 3.0),
    ]
    text = "<|im_start|>user\né😀?<|im_end|><|im_start|>assistant\nok&#60;/s><|im_end|>"
    result = format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert_rows(result, [(1, 1, 2.0, 2, 0, [1, 3], text, [{"start": 52, "end": 62}])])


def test_finds_and_ranks_all_paths_in_forest(spark, tiny_tasks):
    rng = random.Random(0)
    parents = {
        (1, i): rng.randrange(max(i - 5, 0), i) if i else None for i in range(40)
    }
    parents |= {(2, i): 0 if i else None for i in range(30)}
    parents |= {(None, 1): None, (None, 2): 1, (3, 1): 99, (3, 2): 1, (3, 5): None}
    scores = {key: float(rng.randint(0, 2)) for key in parents}
    rows = [
        (*key, parent, "user", "", scores[key] or None)
        for key, parent in parents.items()
    ]
    rows += [rows[3], (1, 4, 0, "user", "an older version", -1.0)]
    rows += [
        (3, child, parent, "user", "cycle", 9.0)
        for child, parent in [(7, 8), (8, 7), (9, 8)]
    ]
    expected = []
    for conv_id in (1, 2, 3, None):
        parent_by_id = {
            i: parent for (conv, i), parent in parents.items() if conv == conv_id
        }
        paths = [[leaf] for leaf in parent_by_id if leaf not in parent_by_id.values()]
        for path in paths:
            while parent_by_id[path[0]] in parent_by_id:
                path.insert(0, parent_by_id[path[0]])
        means = [sum(scores[conv_id, i] for i in path) / len(path) for path in paths]
        ranked = sorted(zip(means, paths), key=lambda p: (-p[0], -len(p[1]), p[1][-1]))
        expected += [(conv_id, branch, *path) for branch, path in enumerate(ranked, 1)]
    messages = add_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "node depth branch"
    )
    paths = format_reply_trees(messages, branches=None)
    assert_rows(paths.select("conv_id", "branch", "score", "message_ids"), expected)


def test_arbitrary_turns_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "&#60;",
        "&#",
        "&",
        "#",
        ";",
        "<",
        "|>",
        "<|im_",
        "\n",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        *("".join(rng.choices(fragments, k=9)) for _ in range(60)),
    ]
    roles = rng.choices(["user", "assistant", None, "a\nb<|im_end|>"], k=len(texts))
    rows = [(1, 10 * turn, *message) for turn, message in enumerate(zip(roles, texts))]
    edge_cases = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "assistant", "z"),
    ]
    rows += [(None, *row) for row in reversed(edge_cases)]
    turns = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "score message_id"
    )
    formatted = format_reply_trees(as_reply_chains(turns)).cache()
    for row in records(parse_formatted_chats(formatted)):
        expected = [(r or "", t or "") for r, t in zip(roles, texts)]
        expected = expected if row.conv_id else [turn[1:] for turn in edge_cases]
        assert [(turn["role"], turn["text"]) for turn in row.turns] == expected
        assert row.loss_texts == [
            text for role, text in expected if role == "assistant"
        ]
    output_text = "".join(row.text for row in records(formatted))
    assert (
        output_text.count(template.opening)
        == output_text.count(template.closing)
        == len(rows)
    )
    assert not any(control in output_text for control in template.reserved)
    formatted.unpersist()


def test_skewed_conversation_is_numbered_across_partitions(spark, tiny_tasks):
    columns = (
        "if(id < 900, 1, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chains = as_reply_chains(spark.range(1000).selectExpr(*columns))
        rows = records(chains.selectExpr("*", "spark_partition_id() AS task"))
    skewed_rows = [row for row in rows if row.conv_id == 1]
    assert len(skewed_rows) == 900 and all(
        row.message_id == int(row.text) + 1 for row in skewed_rows
    )
    assert max(Counter(row.task for row in skewed_rows).values()) < 450


def test_skewed_conversation_with_repeated_turns_is_formatted_across_partitions(
    spark, tiny_tasks
):
    texts = ["again" if i % 3 else f"turn {i}" for i in range(60)]
    rows = [(None, i, "user", text) for i, text in enumerate(texts)] + [
        (2, 0, "user", "again")
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = parse_formatted_chats(
            format_reply_chains(
                spark.createDataFrame(rows, TURNS_SCHEMA), part_bytes=200
            )
        )
        parts = records(parts.selectExpr("*", "spark_partition_id() AS task"))
    skewed_parts = sorted(
        (part for part in parts if part.conv_id is None), key=lambda p: p.turns_before
    )
    assert [turn["text"] for part in skewed_parts for turn in part.turns] == texts
    assert len(parts) == len(skewed_parts) + 1
    assert (
        max(Counter(part.task for part in skewed_parts).values())
        < len(skewed_parts) / 2
    )


def test_text_column_is_shuffled_once_and_never_materialized(
    spark, tmp_path, monkeypatch, capsys
):
    columns = (
        "id div 3 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    spark.range(30).selectExpr(*columns).write.parquet(str(tmp_path / "turns"))
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(reply_trees, "materialize", materialize_spy)
    format_reply_chains(spark.read.parquet(str(tmp_path / "turns"))).explain(
        "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchanges) == 1
    assert materialized_columns and "text" not in materialized_columns


def test_keeps_all_tied_turns_in_deterministic_order(spark):
    texts = ["b", "a", "c", "a"]
    turns = spark.createDataFrame(
        [(1, 0, "user", text) for text in texts], TURNS_SCHEMA
    )
    (row,) = records(parse_formatted_chats(format_reply_chains(turns)))
    texts.sort(key=lambda text: md5(text.encode()).digest())
    assert [turn["text"] for turn in row.turns] == texts


def test_splits_long_path_into_parts_without_data_loss(spark):
    turns = [
        (("user", "assistant")[i % 2], f"{generate_prose(i, 3 * i)} é</s>")
        for i in range(14)
    ]
    rows = [(None, i, *turn) for i, turn in enumerate(turns)] + [(2, 0, *turns[0])]
    chains = as_reply_chains(spark.createDataFrame(rows, TURNS_SCHEMA))
    formatted = spark.createDataFrame(
        format_reply_trees(chains, part_bytes=500).toArrow()
    )
    parts = records(formatted.where("conv_id IS NULL").orderBy("turns_before"))
    assert len(parts) > 4 and all(len(part.text) < 900 for part in parts)
    assert [i for part in parts for i in part.message_ids] == list(range(1, 15))
    assert all(part.turns_before == part.message_ids[0] - 1 for part in parts)

    def expected_digest(conv_id, conv_turns):
        lines = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        length = sum(
            len(row.text) for row in records(formatted) if row.conv_id == conv_id
        )
        return (
            conv_id,
            1,
            len(conv_turns),
            sha256(lines),
            len(loss_text),
            sha256(loss_text),
            length,
        )

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        digests = summarize_paths(parse_formatted_chats(formatted))
        assert_rows(
            digests, [expected_digest(None, turns), expected_digest(2, turns[:1])]
        )


def test_empty_input_returns_no_conversations(spark):
    formatted = format_reply_trees(
        as_reply_chains(spark.createDataFrame([], TURNS_SCHEMA))
    )
    assert summarize_paths(parse_formatted_chats(formatted)).count() == 0


@pytest.mark.parametrize("opening", ["", "===", "<a&b>", "<|im_end|>"])
def test_rejects_templates_that_cannot_round_trip(opening):
    with pytest.raises(ValueError):
        ChatTemplate(opening=opening)
