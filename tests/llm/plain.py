"""Brute-force reference implementations of the operators, on lists of `(doc_id, text)`."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_shared_lines(docs: list[tuple]) -> list[tuple]:
    """Return each document's ID, deduplicated text, original line count and dropped line count."""

    def normalize(line):
        return line.strip(WHITESPACE).translate(_ASCII_LOWERCASE_TABLE)

    def rank(doc_id):
        return float("-inf") if doc_id is None else doc_id

    docs_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(rank(doc_id))
    canonical_ids = {
        k: max(ids) for k, ids in docs_by_line.items() if len(k) >= 20 and len(ids) >= 3
    }
    result = []
    for doc_id, text in docs:
        lines, doc_rank = (text or "").split("\n"), rank(doc_id)
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_rank) == doc_rank
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_near_duplicate_groups(docs: list[tuple], min_jaccard_pct: int) -> list[tuple]:
    """Return each document's ID, shingle count and the minimum ID in its near-duplicate group."""
    shingle_sets = [extract_shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= min_jaccard_pct * max_size
            and groups[a] is not groups[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= min_jaccard_pct * (min_size + max_size - overlap):
                groups[a] |= groups[b]
                for row in groups[b]:
                    groups[row] = groups[a]
    member_ids = [
        [docs[row][0] for row in rows if docs[row][0] is not None] for rows in groups
    ]
    return [
        (doc[0], len(shingles), min(ids, default=None))
        for doc, shingles, ids in zip(docs, shingle_sets, member_ids)
    ]


def remove_duplicate_substrings(docs: list[tuple], min_length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[i : i + min_length], doc_id)
    result = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[i : i + min_length]] < doc_id:
                mask[i : i + min_length] = b"x" * min_length
        removed_spans = [match.span() for match in re.finditer(b"x+", mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result.append((doc_id, len(data), removed_spans, retained_bytes))
    return result


def top_k_by_dot_product(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    """Return the top `k` `(query_id, rank, vec_id, score)` per query from `(id, vector)` lists."""
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            result.append((query_id, rank, vec_id, -score))
    return result


def find_embedding_duplicate_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    """Return the ID, degree and connected component's minimum ID for each `(id, label, vector)`."""
    vectors = np.array([vector for _, _, vector in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    labels = np.array([label for _, label, _ in rows])
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    adjacency &= labels[:, None] == labels
    min_ids = np.array([vec_id for vec_id, _, _ in rows])
    while (
        (next_ids := np.where(adjacency, min_ids, min_ids.max()).min(axis=1)) != min_ids
    ).any():
        min_ids = next_ids
    return list(
        zip(
            [row[0] for row in rows],
            (adjacency.sum(axis=1) - 1).tolist(),
            min_ids.tolist(),
        )
    )


def hard_negatives(
    anchors: list[tuple], candidates: list[tuple], k: int, pct_range=(80, 100)
):
    """Mine hard negatives from lists of `(id, label, vector)`.

    Return `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` tuples.
    """
    result = []
    for anchor_id, label, anchor in anchors:
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, other_label == label)
            for vec_id, other_label, vector in candidates
        )
        positives = [
            (i, -score)
            for score, i, same_label in scored
            if same_label and i != anchor_id
        ]
        negatives = [(i, -score) for score, i, same_label in scored if not same_label]
        for positive_id, pos_score in positives[:k]:
            in_range = [
                row
                for row in negatives
                if pct_range[0] * pos_score <= 100 * row[1] <= pct_range[1] * pos_score
            ]
            for rank, (negative_id, score) in enumerate(in_range[:k], 1):
                result.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return result


def repeat_groups(docs: list[tuple], min_length: int) -> list[tuple]:
    """Return the bytes, doc ID, offset, group size and minimum ID per maximal repeat occurrence."""
    ngram_index, result = defaultdict(list), []
    for doc_id, text in docs:
        data = (text or "").encode()
        for start in range(len(data) - min_length + 1):
            ngram_index[data[start : start + min_length]].append((doc_id, data, start))
    pending = list(ngram_index.items())
    while pending:
        repeat, occurrences = pending.pop()
        if (
            len(
                {
                    data[start - 1] if start else object()
                    for _, data, start in occurrences
                }
            )
            < 2
        ):
            continue
        extensions = defaultdict(list)
        for doc_id, data, start in occurrences:
            extensions[data[start : start + len(repeat) + 1]].append(
                (doc_id, data, start)
            )
        if extensions.pop(repeat, None) or len(extensions) > 1:
            min_id = min(
                {doc_id for doc_id, _, _ in occurrences} - {None}, default=None
            )
            result += [
                (repeat, doc_id, start, len(occurrences), min_id)
                for doc_id, _, start in occurrences
            ]
        pending += extensions.items()
    return result


def find_linked_secrets(
    text: str, parts: tuple, scope_delimiter: str, max_gap: int
) -> list[tuple]:
    """Return `(kind, start, end, is_linked)` for each reported span by comparing all pairs."""
    boundaries = [
        match.start() for match in re.finditer(scope_delimiter, text, re.ASCII)
    ]
    spans = [
        (part, *match.span(), sum(offset < match.start() for offset in boundaries))
        for part in parts
        for match in re.finditer(part.pattern, text, re.ASCII)
        if len(match[part.value_group]) >= part.shortest
    ]
    strong_spans = [(start, end) for part, start, end, _ in spans if not part.weak]
    spans = [
        s
        for s in spans
        if not (s[0].weak and any(a <= s[1] and s[2] <= b for a, b in strong_spans))
    ]
    result = []
    for part, start, end, scope in sorted(spans, key=lambda span: span[1]):
        is_linked = any(
            scope == other_scope
            and start - max_gap <= other_end
            and other_start <= end + max_gap
            for other, other_start, other_end, other_scope in spans
            if part.role in other.goes_with and other.role in part.goes_with
        )
        if is_linked or not part.weak:
            result.append((part.kind, start, end, is_linked))
    return result
