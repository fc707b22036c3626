import random

import pytest

from leadloom.llm.lines import LineIndex, LineRules, drop_boilerplate_lines
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows,
    failing_commit,
    get_physical_plan,
    capture_shuffled_rows,
)

FOOTER = "Subscribe to our newsletter"


def test_edge_cases_and_skewed_line_match_brute_force(spark, tiny_tasks):
    rng = random.Random(0)
    lines = [generate_prose(seed, 6) for seed in range(40)] + [FOOTER] * 15
    lines += [
        f" \t{FOOTER.upper()}\x0b\r",
        f"\u00a0{FOOTER}",
        "",
        "😀" * 19,
        "é" * 20,
        "É" * 20,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 5))) for _ in range(60)]
    docs = list(enumerate([*EDGE_CASE_TEXTS, *texts], -20))
    shared_line = "a line that two documents have"
    docs += [
        (None, FOOTER),
        (None, "x"),
        (70, f"{shared_line}\n{FOOTER}\n{FOOTER}"),
        (3, shared_line),
    ] * 2
    assert_rows(
        drop_boilerplate_lines(documents(spark, docs)), plain.remove_shared_lines(docs)
    )


def test_long_text_with_multiple_batches_matches_brute_force(spark):
    long_text = "\n".join(f"{FOOTER} {i % 2 * i}" for i in range(40_000))
    docs = [
        (0, long_text),
        *[(i, f"{FOOTER} 0\n{FOOTER} {i % 3}") for i in range(1, 9)],
    ]
    result = drop_boilerplate_lines(documents(spark, docs), batches=3)
    assert_rows(result, plain.remove_shared_lines(docs))


def test_index_compacts_runs_by_level_and_recovers_from_failed_commit(spark, tmp_path):
    batches = [
        [(i, f"{FOOTER}\n{generate_prose(i, 8)}\n{generate_prose(i % 2 - 9, 8)}")]
        for i in (5, 4, 3, 2, 1, 7)
    ]

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), fan_in=2, buckets=2)

    levels = []
    for batch_id, batch in enumerate(batches):
        if batch_id == 3:
            with failing_commit("manifests"), pytest.raises(ConnectionError):
                open_index().add(documents(spark, batch), "batch 3")
        for _ in range(2):
            open_index().add(documents(spark, batch), f"batch {batch_id}")
        runs = open_index().runs
        levels.append(sorted(runs.values()))
        if batch_id == 4:
            latest_run = spark.read.parquet(str(tmp_path / min(runs, key=runs.get)))
            assert (
                latest_run.count() == 2
            ), "the footer was settled and is not stored again"
    assert levels == [[0], [1], [0, 1], [2], [0, 2], [1, 2]]
    docs = [doc for batch in batches for doc in batch]
    assert_rows(
        open_index().drop_lines(documents(spark, docs)), plain.remove_shared_lines(docs)
    )
    with pytest.raises(ValueError, match="built for"):
        LineIndex(spark, str(tmp_path), LineRules(min_docs=2))


def test_small_batch_does_not_shuffle_large_index(spark, tmp_path):
    index = LineIndex(spark, f"{tmp_path}/index", buckets=3)
    for start_id in (10_000, 20_000):
        ids_df = spark.range(start_id, start_id + 5000)
        index.add(
            ids_df.selectExpr("id doc_id", f"'{FOOTER} ' || id % 5000 AS text"),
            str(start_id),
        )
    batch = documents(spark, [(1, f"{FOOTER} 7\nown")])
    with capture_shuffled_rows(spark, tmp_path / "log") as counts:
        index.add(batch, "small", version="1")
        assert_rows(index.drop_lines(batch), [(1, "own", 2, 1)])
    assert sum(counts) < 50
    with pytest.raises(FileExistsError, match="other contents"):
        index.add(batch, "small", version="2")


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a\nb")]), "n_lines lost line keeper"
    )
    result = drop_boilerplate_lines(docs)
    assert not any(
        operator in get_physical_plan(result) for operator in ("Python", "Arrow")
    )
    assert result.first() == (1, "a\nb", 2, *docs.columns[3:], 0)
    assert drop_boilerplate_lines(documents(spark, [])).count() == 0
