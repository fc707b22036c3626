"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.columns import WORD_CHARACTER, Documents, bind_once

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from have not or you "
    "der die und den von zu das mit sich des für auf im ist dem nicht ein eine als auch "
    "de la le et les en un du une que est pour qui dans par sur au pas avec il "
    "el y los se del las por con una no su para es al lo como"
).split()

# Sliding window size in words for repetition detection. Must be a power of two.
WINDOW_WORDS = 8

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that the text has twice or more, the first included",
    "n_stop_words": "words that are a stop word, in lower case or capitalised",
    "n_capitals": "capital letters",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if `measure`, divided by `per` if given, is within the thresholds.

    Both are keys of `MEASURES`. Thresholds are inclusive and compared exactly. A ratio is only
    checked once its denominator reaches `judged_from`, since it is unreliable on few words or lines.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    judged_from: int = 1

    def __post_init__(self):
        if unknown := {self.measure, self.per or self.measure} - set(MEASURES):
            raise ValueError(
                f"The rule {self.name} uses unknown measures: {sorted(unknown)}."
            )

    def is_broken(self, measures: Column) -> Column:
        """Return a boolean column that is true when the `measures` struct violates this rule."""
        value = measures[self.measure]
        divisor = measures[self.per] if self.per else F.lit(1)

        def compare_to(threshold: float) -> Column:
            fraction = Fraction(threshold).limit_denominator(1_000_000)
            return value * fraction.denominator - divisor * fraction.numerator

        is_violated = F.lit(False)
        if self.at_least is not None:
            is_violated |= compare_to(self.at_least) < 0
        if self.at_most is not None:
            is_violated |= compare_to(self.at_most) > 0
        return is_violated & (divisor >= self.judged_from) if self.per else is_violated


# Rules that any usable text passes, regardless of language or content type.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.03, judged_from=50
    ),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule(
        "repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5, judged_from=5
    ),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, judged_from=5
    ),
    QualityRule("cut_lines", "n_cut_lines", per="n_lines", at_most=0.3, judged_from=5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add all `MEASURES` of each full `text`, the names of its `broken_rules`, and a `kept` flag.

    There is no shuffle, and the cost per text is O(n log n) in its word count. A null text counts
    as empty, has measures of 0 and is too short. Rows are evaluated independently, so duplicates
    and null ids get a result like any other row. Other columns are preserved unless they share a
    name with a result column. Very long texts are not truncated, and empty input returns no rows.
    """

    def apply_rules(measures: Column) -> Column:
        rule_names = [F.when(rule.is_broken(measures), rule.name) for rule in rules]
        violations = F.array_compact(F.array(*rule_names).cast("array<string>"))
        return measures.withField("broken_rules", violations)

    documents = Documents(docs)
    evaluated = documents.rows.withColumn(
        "found", bind_once(_compute_measures(F.col("text"), stop_words), apply_rules)
    )
    results = {name: F.col("found")[name] for name in (*MEASURES, "broken_rules")}
    return documents.with_results(
        evaluated, **results, kept=F.size("found.broken_rules") == 0
    )


def _compute_measures(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_if(items: Column, predicate) -> Column:
        return F.size(F.filter(items, predicate))

    def build_measures(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_word_forms)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
            ),
            "n_cut_lines": count_if(
                lines,
                lambda line: bind_once(F.rtrim(line, F.lit(" \t\r")), _is_truncated),
            ),
        }
        return F.struct(*[values[name].cast("long").alias(name) for name in MEASURES])

    all_words = F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_measures(words, lines)),
    )


def _is_truncated(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _reduce_sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Reduce each sliding window to one value by recursively combining the values of its halves."""

    def combine_halves(halves: Column) -> Column:
        num_windows = F.greatest(F.size(halves) - width, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, num_windows),
            F.slice(halves, width + 1, num_windows),
            combine,
        )

    return (
        items
        if width == WINDOW_WORDS
        else _reduce_sliding_windows(
            bind_once(items, combine_halves), combine, 2 * width
        )
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated windows by sorting them. Skip the sort if all hashes are distinct."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(sorted_windows, i - 1)["text"],
                F.get(sorted_windows, i + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    window_hashes = _reduce_sliding_windows(
        word_hashes, lambda left, right: F.xxhash64(left).bitwiseXOR(right)
    )
    window_texts = _reduce_sliding_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    indexed_windows = F.transform(
        window_texts, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
    )
    covered_count = bind_once(
        bind_once(F.sort_array(indexed_windows), find_repeat_starts),
        count_covered_words,
    )
    all_distinct = (
        F.size(F.array_distinct(window_hashes)) > F.size(words) - WINDOW_WORDS
    )
    return F.when(all_distinct, 0).otherwise(covered_count)
