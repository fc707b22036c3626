"""Credential detection and redaction using only built-in Spark functions.

A credential has up to three components: an identifier, a secret and an endpoint. Some can be
recognized by their format alone. Others, like `user: bob` or `pwd=hunter2`, are ambiguous on their
own and are reported only if a complementary match occurs nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.columns import Documents, bind_once
from leadloom.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex `pattern`.

    A match is dropped if capture group `value_group` is shorter than `shortest`. A `weak` match is
    reported only if linked. Two matches can link if each lists the other's `role` in `goes_with`.
    """

    kind: str
    role: str
    goes_with: tuple[str, ...]
    pattern: str
    weak: bool = True
    value_group: int = 0
    shortest: int = 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_BOUNDARY = "(?i)(?<![a-z])"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Credential formats found in code, configuration files and connection strings.
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_AWS_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_LOGIN_PATTERN = rf"{_NAME_BOUNDARY}(user(_?name)?|login|uid|(client|account|app|key)_?s?id){_ASSIGNMENT_OPERATOR}[\w.@+-]+"
_PASSPHRASE_PATTERN = rf"""{_NAME_BOUNDARY}(pass(word|wd|phrase)?|pwd|pin|auth|key|secret){_ASSIGNMENT_OPERATOR}[^\s"',;]+"""
_OPAQUE_TOKEN_PATTERN = (
    f"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{32}})"
    f"(?={_TOKEN_CHARACTER}*[0-9])(?={_TOKEN_CHARACTER}*[a-z])(?={_TOKEN_CHARACTER}*[A-Z]){_TOKEN_CHARACTER}+={{0,2}}"
)
_URL_CREDENTIALS_PATTERN = r"://[^\s/:@]*+:[^\s/@]++@"
_ENDPOINT_PATTERN = (
    rf"{_NAME_BOUNDARY}((host(_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR}|"
    r"(https?|s?ftp|ssh|smtps?|ldaps?|amqps?|rediss?|mysql|postgres(ql)?|mongodb(\+srv)?)://)"
    r"""[^\s"',;<>]+"""
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        _ASSIGNMENT_PATTERN,
        weak=False,
        value_group=2,
        shortest=6,
    ),
    CredentialPattern(
        "access", IDENTIFIER, (SECRET,), _AWS_ACCESS_KEY_PATTERN, weak=False
    ),
    CredentialPattern("hex", SECRET, (IDENTIFIER,), _HEX_PATTERN, weak=False),
    CredentialPattern("login", IDENTIFIER, (SECRET,), _LOGIN_PATTERN),
    CredentialPattern("phrase", SECRET, (IDENTIFIER, ENDPOINT), _PASSPHRASE_PATTERN),
    CredentialPattern("opaque", SECRET, (IDENTIFIER,), _OPAQUE_TOKEN_PATTERN),
    CredentialPattern("url_login", SECRET, (ENDPOINT,), _URL_CREDENTIALS_PATTERN),
    CredentialPattern("address", ENDPOINT, (SECRET,), _ENDPOINT_PATTERN),
)
# A blank line, or a line with only a [section] header, ends a scope.
SCOPE_BREAK_PATTERN = r"\n[\x20\t]*+(\[[\w .-]++\][\x20\t]*+)?\r?\n"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 200,
) -> DataFrame:
    """Add a `secrets` array of the spans found in `text`, sorted by start and then by rule order.

    Each span has a `kind`, zero-based code point offsets `start` and `end` (exclusive), the
    equivalent `start_byte` and `end_byte`, and a `linked` flag, which is true if a complementary
    match in the same scope is at most `max_distance` characters away. Spans of different kinds may
    overlap, but a weak span contained in a strong one is dropped.

    Null and empty texts have no secrets. Each row gets the result for its own text, even if its
    id is null or duplicated. Other columns are preserved, but an existing `secrets` is replaced.
    Long texts are scanned without truncation, and an empty input returns no rows.
    """
    documents = Documents(docs)
    candidates = materialize(_find_candidates(documents.rows, rules))
    join_keys = [*Documents.KEY, "start", "part"]
    linked_df = _filter_linked_candidates(candidates, rules, max_distance).select(
        *join_keys, F.lit(True).alias("linked")
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("part")].alias("kind")
    span = F.struct(kind, "start", "end", "start_byte", "end_byte", "linked").alias(
        "span"
    )
    spans_df = (
        candidates.join(linked_df.distinct(), join_keys, "left")
        .fillna({"linked": False})
        .where("linked OR NOT weak")
        .groupBy(*Documents.KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "part", span)))["span"].alias(
                "spans"
            )
        )
    )
    joined_df = documents.rows.join(spans_df, Documents.KEY, "left")
    return documents.with_results(joined_df, secrets=F.coalesce("spans", F.array()))


def redact_text(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each `secrets` span in `text` with `marker`; overlapping spans share one marker.

    Starts and ends are sorted independently, and text is kept wherever the i-th end precedes the
    next start.
    """

    def redact_bytes(content: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return F.when(
                start <= end, content.substr(start + 1, end - start).cast("string")
            )

        segment_starts = F.array_prepend(F.sort_array(secrets["end_byte"]), 0)
        segment_ends = F.array_append(secrets["start_byte"], F.length(content))
        return F.array_join(
            F.zip_with(segment_starts, segment_ends, extract_segment), marker
        )

    return F.when(
        F.size(secrets) > 0, bind_once(text.cast("binary"), redact_bytes)
    ).otherwise(text)


def _find_candidates(docs: DataFrame, rules: Sequence[CredentialPattern]) -> DataFrame:
    """Return one row per match, with its rule index (`part`), offsets and `scope`.

    Spark's regex functions return the matched text without offsets, so offsets are computed as a
    running sum of the lengths of the matches and the gaps between them.
    """
    scope_breaks = _extract_matches(
        len(rules), CredentialPattern("", "", (), SCOPE_BREAK_PATTERN)
    )
    rule_matches = F.concat(
        *[_extract_matches(rule_idx, rule) for rule_idx, rule in enumerate(rules)]
    )
    all_matches = bind_once(
        rule_matches,
        lambda matches: F.when(F.size(matches) > 0, F.concat(matches, scope_breaks)),
    )
    rule_window = Window.partitionBy(*Documents.KEY, "part").orderBy("ordinal")
    doc_window = Window.partitionBy(*Documents.KEY).orderBy("start")
    is_scope_break = F.col("part") == len(rules)
    return (
        docs.select(*Documents.KEY, F.inline(all_matches))
        .distinct()
        .repartition(*Documents.KEY)
        .withColumn("end", F.sum("step").over(rule_window).cast("int"))
        .withColumn("end_byte", F.sum("step_bytes").over(rule_window).cast("int"))
        .where("long_enough")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("length_bytes"))
        .withColumn(
            "weak", F.lit([*(rule.weak for rule in rules), True])[F.col("part")]
        )
        .withColumn("scope", F.count_if(is_scope_break).over(doc_window))
        .withColumn("sure_until", F.max(F.expr("if(weak, 0, end)")).over(doc_window))
        .where(~is_scope_break & F.expr("NOT weak OR end > sure_until"))
        .select(
            *Documents.KEY,
            "part",
            "weak",
            "scope",
            "start",
            "end",
            "start_byte",
            "end_byte",
        )
    )


def _extract_matches(rule_idx: int, rule: CredentialPattern) -> Column:
    """Return each match's length and `step`, the distance from the previous match end to its end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def build_match_struct(entry: Column, ordinal: Column) -> Column:
        match, gap = entry["match"], entry["gap"]
        return F.struct(
            F.lit(rule_idx).alias("part"),
            ordinal.alias("ordinal"),
            F.length(match).alias("length"),
            F.octet_length(match).alias("length_bytes"),
            (F.length(gap) + F.length(match)).alias("step"),
            (F.octet_length(gap) + F.octet_length(match)).alias("step_bytes"),
            (F.length(entry["value"]) >= rule.shortest).alias("long_enough"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        values = F.regexp_extract_all(text, pattern, rule.value_group)
        schema = "array<struct<match: string, gap: string, value: string>>"
        entries = F.arrays_zip(
            matches, gaps, values if rule.value_group else matches
        ).cast(schema)
        return F.when(
            F.size(matches) > 0, F.transform(entries, build_match_struct)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, pattern, 0), build_match_array)


def _filter_linked_candidates(
    candidates: DataFrame, rules: Sequence[CredentialPattern], max_distance: int
) -> DataFrame:
    """Return candidates with a complementary match within `max_distance`; may contain duplicates.

    The range join splits each scope into bins, so a candidate is compared only with nearby
    candidates, regardless of how many the document has.
    """

    def explode_bins(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins_expr = f"explode(sequence({start_col} div {max_distance + 1}, {end_col} div {max_distance + 1}))"
        return spans.withColumn("cell", F.expr(bins_expr))

    range_exprs = (
        f"start - {max_distance} AS reach_from",
        f"end + {max_distance} AS reach_to",
    )
    search_ranges = candidates.selectExpr(
        *Documents.KEY, "scope", "part AS other", *range_exprs
    )
    is_complementary = [
        a.role in b.goes_with and b.role in a.goes_with for a in rules for b in rules
    ]
    return (
        explode_bins(candidates, "start", "end")
        .alias("own")
        .join(
            explode_bins(search_ranges, "reach_from", "reach_to").alias("near"),
            [
                *[
                    F.expr(f"own.{key} = near.{key}")
                    for key in (*Documents.KEY, "scope", "cell")
                ],
                F.expr("start <= reach_to AND end >= reach_from"),
                F.lit(is_complementary)[F.col("part") * len(rules) + F.col("other")],
            ],
            "left_semi",
        )
    )
