"""Pair assignment uploads with their corresponding conversion uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ordered import with_window_measures, last_seen, next_non_null
from leadloom.workspace import materialize


def pair_uploads(files: DataFrame) -> DataFrame:
    """Return `(assignments_path, conversions_path, status)` for each assignments file.

    `files` has `file_path`, `kind`, `uploaded_at` and the `status` from `Uploads`. Each assignments
    file is matched to the conversions file nearest in upload time, valid or not, with ties broken
    by the smallest path. The status is `ok` if both files are, `unpaired` if there is no match, and
    `rejected` otherwise. A null upload time defaults to 1970-01-01.

    All files are ordered by upload time, so only the previous and next conversions files need to
    be compared.
    """
    upload_time = F.expr("coalesce(uploaded_at, TIMESTAMP_NTZ '1970-01-01')")
    files = files.withColumn("uploaded_at", upload_time)
    conversions = (
        files.where("kind = 'conversions'")
        .groupBy("uploaded_at")
        .agg(F.expr("min(struct(file_path, status, uploaded_at)) AS orders"))
    )
    assignments = files.where("kind = 'assignments'").select(
        "file_path", "status", "uploaded_at"
    )
    timeline = materialize(
        assignments.unionByName(conversions, allowMissingColumns=True)
    )
    neighbours = {
        "earlier": last_seen(F.col("orders")),
        "later": next_non_null("orders"),
    }
    distance_expr = (
        "other -> struct(abs(other.uploaded_at - uploaded_at) AS apart, other AS file)"
    )
    candidates_expr = f"filter(transform(array(earlier, later), {distance_expr}), one -> isnotnull(one.apart))"
    status_expr = """CASE
        WHEN partner IS NULL THEN 'unpaired'
        WHEN status = 'ok' AND partner.status = 'ok' THEN 'ok'
        ELSE 'rejected'
    END AS status"""
    path_exprs = (
        "file_path AS assignments_path",
        "partner.file_path AS conversions_path",
    )
    return (
        with_window_measures(timeline, [], ["uploaded_at", "file_path"], **neighbours)
        .where("orders IS NULL")
        .withColumn("partner", F.expr(f"array_min({candidates_expr}).file"))
        .selectExpr(*path_exprs, status_expr)
    )
