import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadloom.llm import parcels, slabs
from leadloom.llm.repeat_groups import repeat_groups
from leadloom.llm.repeats import remove_repeats
from leadloom.llm.suffix_array import PADDING, find_maximal_repeats
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, records, sort_rows


@given(
    st.dictionaries(st.text("ab\0", min_size=2, max_size=9), st.booleans(), min_size=1)
)
def test_interval_scan_finds_exactly_the_maximal_repeats(duplicate_flags):
    strings = [string.encode() for string in duplicate_flags]
    occurrences = defaultdict(set)
    contexts = defaultdict(lambda: (set(), set()))
    for string_id, (string, is_duplicated) in enumerate(
        zip(strings, duplicate_flags.values())
    ):
        spans = [
            (a, b) for a in range(len(string)) for b in range(a + 2, len(string) + 1)
        ]
        for copy, (a, b) in (
            (copy, span) for copy in range(1 + is_duplicated) for span in spans
        ):
            occurrences[string[a:b]].add((string_id, a, b - a))
            contexts[string[a:b]][0].add(string[a - 1] if a else (string_id, copy))
            contexts[string[a:b]][1].add(string[b : b + 1] or (string_id, copy))
    expected = [
        sorted(occurrences[s])
        for s, sides in contexts.items()
        if min(map(len, sides)) > 1
    ]

    matrix = np.array(
        [list(string.ljust(9, bytes([PADDING]))) for string in strings], np.uint8
    )
    lengths = np.array([len(string) for string in strings])
    repeats = find_maximal_repeats(
        matrix, lengths, np.array(list(duplicate_flags.values())), 2
    )
    actual_occurrences = list(zip(repeats.string, repeats.offset, repeats.length))
    groups = [
        sorted(actual_occurrences[a:b])
        for a, b in zip(repeats.bounds, repeats.bounds[1:])
    ]
    assert sorted(groups) == sorted(expected)


@pytest.mark.parametrize("length, is_relayed", [(8, False), (50, False), (50, True)])
def test_removal_matches_brute_force(spark, monkeypatch, length, is_relayed):
    monkeypatch.setattr(slabs, "SLICE_BYTES", 5000)
    if is_relayed:
        monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 2000)
        monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 3)
        monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    rng = random.Random(0)
    base = generate_prose(1, 120)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"<{n}>{'0123456789'.join('abcdefg')[:n]}" for n in (48, 49, 50, 51, 60)),
        *(replace_random_words(base, seed, seed % 4) for seed in range(60)),
        *(
            unit * count
            for unit in ("a", "ab", "\0", "é😀")
            for count in (49, 50, 51, 300)
        ),
        *("".join(rng.choices(["ab" * 9, "a", "b" * 7], k=30)) for _ in range(20)),
        generate_prose(2, 40_000),
        generate_prose(3, 10) + generate_prose(2, 40_000)[100_001:150_000],
        generate_prose(4, 30) * 3,
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts, -5),
        (None, base),
        (None, generate_prose(5, 40)),
        (900, generate_prose(5, 40)),
    ]
    docs += [(901, generate_prose(6, 40))] * 2
    rows = records(
        remove_repeats(
            add_conflicting_columns(documents(spark, docs), "slab kept"), length
        )
    )
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [(span["start"], span["end"]) for span in row.removed],
            row.kept,
        )
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        plain.remove_duplicate_substrings(docs, length)
    )


def test_groups_list_all_occurrences_of_their_repeat(spark):
    passage = generate_prose(7, 40)
    docs = [
        (
            i,
            f"{generate_prose(10 + i, 12)} {passage[5 * i :]} {generate_prose(30 + i, 12)}",
        )
        for i in range(12)
    ]
    docs += [
        (20, f"{passage} and again {passage}"),
        (21, generate_prose(8, 100)),
        (22, None),
    ]
    groups = defaultdict(list)
    for row in records(repeat_groups(documents(spark, docs))):
        groups[row.repeat, row.n_occurrences, row.first_doc_id].append(
            (row.doc_id, row.start)
        )
    assert max(size for _, size, _ in groups) == 14
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for (repeat, size, first_doc_id), occurrences in groups.items():
        expected = [
            (doc_id, start)
            for doc_id, content in contents
            for start in range(len(content))
            if content.startswith(repeat, start)
        ]
        assert len(repeat) >= 50
        assert (sorted(occurrences), size, first_doc_id) == (
            expected,
            len(expected),
            expected[0][0],
        )


@pytest.mark.parametrize("length", [8, 50])
def test_groups_match_maximal_repeats_of_full_texts(spark, monkeypatch, length):
    monkeypatch.setattr(slabs, "SLICE_BYTES", 3000)
    monkeypatch.setattr("leadloom.llm.repeat_groups.BLOCK_ENTRIES", 5)
    rng = random.Random(1)
    passage = generate_prose(1, 330)
    base = generate_prose(2, 60)
    texts = [f"{marker}{passage}{marker}" for marker in "123"] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [replace_random_words(base, seed, seed % 3) for seed in range(20)]
    texts += [unit * count for unit in ("a", "ab", "é😀") for count in (51, 90)]
    texts += ["".join(rng.choices(["ab" * 9, "a", "b" * 7], k=12)) for _ in range(6)]
    docs = [
        *enumerate(texts),
        (None, base),
        (None, generate_prose(3, 20)),
        (None, generate_prose(3, 20)),
        (7, base),
    ]
    expected = plain.repeat_groups(docs, length)
    assert [row for row in expected if row[1] == 0 and len(row[0]) >= 50] == [
        (passage.encode(), 0, 1, 3, 0)
    ]
    df = add_conflicting_columns(documents(spark, docs), "repeat start window")
    assert_rows(repeat_groups(df, length), expected)


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert repeat_groups(documents(spark, [])).count() == 0
