import pytest

from leadloom.llm.quality import QualityRule, evaluate_quality
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{eight_gram} i {eight_gram} j",
        f"{eight_gram}\n{eight_gram.replace(' ', '\t')} A B C D E F G H",
        "ab c d e f g h i a bc d e f g h i",
        "same\n \nsame\n \nsame \nsame\r\n#*$%&|<>!",
        generate_prose(1, 60_000) + " " + generate_prose(1, 500),
        "again and " * 30_000,
    ]
    docs = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "another text")]
    result = evaluate_quality(documents(spark, docs)).select(
        "doc_id", "text", *METRIC_COLUMNS
    )
    assert_rows(
        result,
        [(doc_id, text, *plain.compute_quality_metrics(text)) for doc_id, text in docs],
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    clean_text = generate_prose(2, 80)
    lines = [generate_prose(seed, 7) for seed in range(10)]
    cases = [
        (clean_text, []),
        (generate_prose(2, 20), []),
        (generate_prose(2, 19), ["too_short"]),
        (None, ["too_short"]),
        (f"{clean_text} {clean_text}", ["repeated_phrases"]),
        (clean_text + " " + "x" * 900, ["word_length"]),
        (clean_text.replace("the", "the ###"), ["symbols"]),
        (" ".join(f"item{i}" for i in range(60)), ["few_stop_words"]),
        (generate_prose(2, 30).upper(), ["shouting"]),
        ("\n".join([clean_text, *["Menu"] * 6]), ["repeated_lines"]),
        ("\n".join(f" • {line}" for line in lines), ["bullet_lines"]),
        ("\n".join(f"{line}... \r" for line in lines), ["cut_lines"]),
    ]
    result = evaluate_quality(
        documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    expected = [
        (i, violations, not violations) for i, (_, violations) in enumerate(cases)
    ]
    assert_rows(result.select("doc_id", "broken_rules", "kept"), expected)


def test_rule_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.3)
    ]
    docs = documents(spark, [(n, "w " * 9 + "w" + "#" * n) for n in range(5)])
    result = evaluate_quality(docs, rules).select("doc_id", "kept")
    assert_rows(result, [(0, False), (1, True), (2, True), (3, True), (4, False)])


def test_rejects_unknown_metrics():
    with pytest.raises(ValueError, match="n_typos"):
        QualityRule("typos", "n_typos", at_most=1)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "two words")]), "found KEPT n_words"
    )
    row = evaluate_quality(docs).first()
    assert row[: len(docs.columns)] == (
        1,
        "two words",
        "found",
        False,
        2,
        *docs.columns[5:],
    )
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_physical_plan_is_projection_over_scan(spark, data_root):
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Generate", "Python", "Arrow")
    )
    assert plan.count("array_distinct") == 2
