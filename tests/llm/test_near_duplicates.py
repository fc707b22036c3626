import random

import pyarrow as pa
import pytest

from leadloom.llm import near_duplicates
from leadloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from leadloom.llm.shingles import ShingleSets, SimilarityConfig
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_edge_cases_chains_and_threshold_boundary_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE\n",
        "a b c",
        "A  b\tc",
        "a b c d",
        "É x",
        "é x",
        # Pairs sharing 85 and 84 of 100 shingles: at and just below the threshold.
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 89),
            make_numbered_words(200, 304),
            make_numbered_words(200, 288),
        ),
        *(make_numbered_words(1000 + 6 * step, 1104 + 6 * step) for step in range(30)),
        generate_prose(1, 100_000),
        replace_random_words(generate_prose(1, 100_000), 1, 500),
    ]
    docs = [
        *enumerate(reversed(texts)),
        (None, "a b c"),
        (None, "alone"),
        (3, "z"),
        (3, "z"),
    ]
    result = group_near_duplicates(documents(spark, docs), SimilarityConfig(0.85))
    assert_rows(result, plain.find_near_duplicate_groups(docs, 85))


@pytest.mark.parametrize("as_one_family", [False, True])
def test_candidate_group_spanning_multiple_blocks_keeps_all_links(
    spark, monkeypatch, as_one_family
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 40_000)
    base = generate_prose(2, 200)
    cluster = [replace_random_words(base, seed, seed % 7) for seed in range(200)]
    # Each of these is similar to one outlier in the cluster and to no other document.
    cluster += [
        replace_random_words(cluster[seed], 1000 + seed, 3) for seed in range(5, 200, 7)
    ]
    docs = list(enumerate(cluster + [base] * 100))
    expected = plain.find_near_duplicate_groups(docs, 85)
    assert 20 < len({component for _, _, component in expected}) < 150
    if as_one_family:
        # Use a single candidate group so smaller groups cannot mask a link the large one misses.
        monkeypatch.setattr(near_duplicates, "_families", one_family)
    assert_rows(
        group_near_duplicates(documents(spark, docs), SimilarityConfig(0.85)), expected
    )


def test_templated_pages_are_compared_once_using_shingle_differences(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    original_method = near_duplicates._CandidateVerifier._stray_links
    comparison_stats = []

    def verifier_spy(verifier, members):
        comparison_stats.extend(
            members.selectExpr("count(*)", "avg(size(differences))").first()
        )
        return original_method(verifier, members)

    monkeypatch.setattr(
        near_duplicates._CandidateVerifier, "_stray_links", verifier_spy
    )
    rng = random.Random(0)
    parts = [generate_prose(seed, 30) for seed in range(10)]
    docs = [
        (i, " ".join(f"{part} v{rng.randrange(5)}" for part in parts))
        for i in range(300)
    ]
    expected = plain.find_near_duplicate_groups(docs, 88)
    assert 20 < len({component for _, _, component in expected}) < 280
    assert_rows(
        group_near_duplicates(documents(spark, docs), SimilarityConfig(0.88)), expected
    )
    assert comparison_stats[0] <= len(docs) and comparison_stats[1] < 0.25 * 300


def one_family(nodes):
    pivot = nodes.groupBy().min("node").first()[0]
    return nodes.selectExpr(f"{pivot}L AS pivot", "node", "weight")


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    starts = range(0, 600_000, 300)
    texts = [
        make_numbered_words(start + shift, start + shift + 94)
        for start in starts
        for shift in (0, 10)
    ]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    signatures = shingle_sets.signatures(64)
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.8, 0.8], abs=0.005)
    assert matches.mean(axis=(1, 2)).var() < 0.6 * matches[:, :, 0].mean(axis=1).var()
    bands = shingle_sets.band_keys(SimilarityConfig(0.8))
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(3, 100)
    rows = [
        (5, replace_random_words(text, 1, 1)),
        (2, text),
        (2, text),
        (9, "other"),
        (None, "x"),
        (1, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "keeper copy component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
