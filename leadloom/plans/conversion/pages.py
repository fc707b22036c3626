"""Rendering of tables from one or more reports as numbered lines in print order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import week_label
from leadloom.plans.conversion import display
from leadloom.plans.conversion.counts import report_key_columns
from leadloom.plans.conversion.matrices import with_week_arrays
from leadloom.settings import LABEL_FRAGMENTS, SEGMENTS

_MATRICES = {"mix_matrix": "mix", "rate_matrix": "rate", "order_matrix": "orders"}
SECTIONS = ("overview", "weekly", "campaigns", *_MATRICES, "segments", "findings")


def expand_text_columns(lines: DataFrame, num_cols: int) -> DataFrame:
    """Replace the `texts` array with columns `text_1` to `text_<num_cols>`."""
    text_exprs = [f"get(texts, {i}) AS text_{i + 1}" for i in range(num_cols)]
    return lines.selectExpr("* EXCEPT (texts)", *text_exprs)


def render_section_lines(
    section: str, df: DataFrame, fragments: Sequence[str] = LABEL_FRAGMENTS
) -> DataFrame:
    """Render each row of a section's table as `(section_no, section, line_no, label, texts)`.

    Line 0 is the header, and an empty table produces no lines. Multi-report output has a leading
    `report` column.
    """
    week_headers, week_texts = [], []
    if matrix := _MATRICES.get(section):
        value_col, dtype = display.MATRIX_VALUES[matrix]
        df = with_week_arrays(df, value_col, dtype)
        label = display.matrix_label(fragments)
        week_headers = [F.transform("weeks", lambda week: week_label(week))]
        week_texts = [
            F.transform(value_col, lambda cell: display.cell_text(matrix, cell))
        ]
    else:
        label = display.row_label(section)
    report_keys = report_key_columns(df)
    metrics = display.format_metrics(df)
    metrics.pop("position", None)
    is_header = F.col("line_no") == 0
    header = F.concat(*week_headers, F.lit(list(metrics)))
    line = F.concat(*week_texts, F.array(*metrics.values()))
    return (
        df.withColumn("position", _position(section, report_keys))
        .selectExpr(
            "*", "explode(if(position = 1, array(0L, 1L), array(position))) AS line_no"
        )
        .select(
            *report_keys,
            F.expr(f"{SECTIONS.index(section) + 1} AS section_no"),
            F.expr(f"'{section}' AS section"),
            "line_no",
            F.when(is_header, section).otherwise(label).alias("label"),
            F.when(is_header, header).otherwise(line).alias("texts"),
        )
    )


def _position(section: str, report_keys: list[str]) -> Column:
    if section == "weekly":
        return F.row_number().over(Window.partitionBy(*report_keys).orderBy("week"))
    if section == "segments":
        return F.array_position(F.lit(list(SEGMENTS)), F.col("segment"))
    return F.lit(1) if section in ("overview", "findings") else F.col("position")
