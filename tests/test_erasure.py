"""Tests for customer PII erasure. All names and phone numbers are synthetic."""

import pyarrow.parquet as pq
import pytest

from leadloom.jobs.erasure import erase_customers
from leadloom.settings import RUN_TIME
from leadloom.sinks import exports
from leadloom.sources.tables import Sources
from tests.support import assert_rows, records, collect_sorted_rows, write_tables

OPT_OUT_REASON = "Asked us not to call"
CONTACT_POINTS = [
    ("LEAD", 1, "PHONE", "gone home"),
    ("LEAD", 1, "PHONE", "office"),
    ("LEAD", 1, "PHONE", "0000000000"),
    ("CONTACT", 2, "PHONE", "gone home"),
    ("CONTACT", 2, "EMAIL", "gone mail"),
    ("CONTACT", 2, "PHONE", "second"),
    ("COMPANY", 3, "IM", "gone home"),
    ("LEAD", 2, "PHONE", "second"),
    *[("CONTACT", 100 + i, "PHONE", "office") for i in range(20)],
]
ORDERS = [
    (1, "gone home", "gone A", 7, 5),
    (2, "gone", "gone B", 2, 6),
    (3, "office", "C", 1, 7),
]
LEADS = [(1, "gone name", OPT_OUT_REASON), (2, "Lê Hà", "Too dear")]


@pytest.fixture
def crm(spark, tmp_path_factory):
    def to_dicts(columns, rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    tables = {
        "leads": to_dicts("lead_id full_name failure_reason", LEADS),
        "contact_points": to_dicts(
            "entity_id element_id type_id contact_value", CONTACT_POINTS
        ),
        "purchases": to_dicts("order_id phone customer_name contact_id price", ORDERS),
    }
    sources = Sources(spark, str(write_tables(tmp_path_factory.mktemp("crm"), tables)))
    phones = [
        (phone, "own")
        for phone in ("gone home", "gone home", "second", "0000000000", None)
    ]
    return sources.replace(
        call_log=spark.createDataFrame(phones, "phone string, note string")
    )


def test_interrupted_erasure_resumes_and_leaves_no_pii(
    spark, crm, tmp_path, monkeypatch
):
    def fail_after_writing_orders(df, path):
        if "customer_name" in exports.store(df, path).columns:
            raise ConnectionError("made-up outage")
        return spark.read.parquet(path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("leadloom.jobs.erasure.store", fail_after_writing_orders)
        erase_customers(crm, str(tmp_path), RUN_TIME)
    lead_files = set(tmp_path.glob("*/leads.parquet/*"))
    with pytest.raises(FileExistsError, match="request"):
        erase_customers(
            crm, str(tmp_path), RUN_TIME, spark.sql("SELECT 'second' AS phone")
        )

    result = erase_customers(crm, str(tmp_path), RUN_TIME)
    redacted = result.sources
    assert lead_files and set(tmp_path.glob("*/leads.parquet/*")) == lead_files
    assert_rows(
        redacted.leads["lead_id", "full_name", "failure_reason"],
        [(1, None, None), LEADS[1]],
    )
    assert_rows(
        redacted.contact_points,
        [(*row[:3], None) for row in CONTACT_POINTS[:7]] + CONTACT_POINTS[7:],
    )
    orders_df = redacted.purchases.select(
        "order_id", "phone", "customer_name", "contact_id", "price"
    )
    assert_rows(orders_df, [(1, None, None, 7, 5), (2, None, None, 2, 6), ORDERS[2]])
    expected_phones = [None, None, None, "second", "0000000000"]
    assert_rows(
        redacted.as_stored("call_log"), [(phone, "own") for phone in expected_phones]
    )
    counts = collect_sorted_rows(result.record.read(spark))
    assert len(counts) == 11 and ("call_log", "phone", 5, 2, 2) in counts
    for file in filter(lambda path: path.is_file(), tmp_path.rglob("*")):
        assert b"gone" not in file.read_bytes()
        assert file.suffix != ".parquet" or "gone" not in str(
            pq.read_table(file).to_pylist()
        )

    rerun_audit_df = erase_customers(
        redacted, f"{tmp_path}/again", RUN_TIME
    ).record.read(spark)
    assert not any(row.erased_values for row in records(rerun_audit_df))


def test_requested_phone_is_erased_regardless_of_owner_count(spark, crm, tmp_path):
    phones_df = spark.sql(
        "SELECT explode(array('office', '0000000000', NULL)) AS phone"
    )
    redacted = erase_customers(crm, str(tmp_path), RUN_TIME, phones_df).sources
    assert_rows(redacted.contact_points.dropna(), [CONTACT_POINTS[7]])
    assert_rows(
        redacted.call_log.select("phone").dropna(), [("second",), ("0000000000",)]
    )
