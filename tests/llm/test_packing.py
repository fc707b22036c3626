import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from leadloom.llm.packing import assemble_sequences, pack_documents, plan_packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_packed,
    documents,
    generate_prose,
    get_vocabulary_path,
    add_conflicting_columns,
)
from tests.support import records


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Apply the packing algorithm one piece at a time and return the sequence sizes."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    sizes = []
    while large:
        sizes.append(large.pop())
        if best_fit := max(
            (other for other in large if sizes[-1] + other <= capacity), default=0
        ):
            large.remove(best_fit)
            sizes[-1] += best_fit
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_bin_size := max(
            (size for size in sizes if size + length <= capacity), default=0
        ):
            sizes.remove(best_bin_size)
        sizes.append(best_bin_size + length)
    return sizes


@given(st.lists(st.integers(1, 30) | st.integers(1, 6), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    sizes, placed = Counter(), Counter()
    for step in plan_packing(Counter(lengths), 30):
        assert step.first_rank == placed[step.length]
        placed[step.length] += step.count
        for i in range(step.count):
            sequence, slot = divmod(i, step.per_sequence)
            assert (
                sizes[step.first_sequence + sequence]
                == step.first_offset + slot * step.length
            )
            sizes[step.first_sequence + sequence] += step.length
    assert placed == Counter(lengths)
    assert sorted(sizes.values()) == sorted(pack_sequentially(lengths, 30))


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**12) // length for length in range(1, 4097)}
    assert len(plan_packing(histogram, 4096)) < 50_000


def test_packs_edge_case_long_and_duplicate_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (62, 63, 64, 127)),
        generate_prose(0, 20_000),
    ]
    texts += [generate_prose(seed, seed % 20) for seed in range(100)] + [
        "the same again"
    ] * 100
    docs = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "one"), (4, "another")]
    df = add_conflicting_columns(documents(spark, docs), "length piece rank salt")
    packed = pack_documents(df, get_vocabulary_path(), 64, end_id=1)
    count = assert_packed(packed, docs, 64)
    sequences = {row.sequence_id: row for row in records(assemble_sequences(packed))}
    assert len(sequences) == count
    for piece in records(packed):
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[piece.offset : piece.offset + piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_frequent_length_fills_gaps_without_range_join(spark, capsys):
    docs = list(enumerate(["a " * count for count in range(33, 62)] + [""] * 700))
    packed = pack_documents(documents(spark, docs), get_vocabulary_path(), 64, end_id=1)
    assert assert_packed(packed, docs, 64) == math.ceil((sum(range(34, 63)) + 700) / 64)
    packed.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("first_rank" in line for line in joins)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), get_vocabulary_path(), 64, end_id=1
        ).count()
        == 0
    )


def test_assemble_sequences_handles_empty_input(spark):
    packed = pack_documents(documents(spark, []), get_vocabulary_path(), 8, 1)
    assert assemble_sequences(packed).count() == 0
