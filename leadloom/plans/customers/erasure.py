"""Resolve erasure requests and redact the affected names and contact details."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import is_valid_phone
from leadloom.operators.key_filter import KeyFilter
from leadloom.plans.customers.contacts import OWNER_ENTITIES, phone_entries
from leadloom.session import run_concurrently
from leadloom.workspace import materialize

# The failure reason of a lead who asked not to be called.
REQUEST_REASON = "Asked us not to call"
# A phone with more owners is treated as an office number, which a lead's opt-out cannot erase.
MAX_OWNERS = 20

# PII columns to null out in each table.
PERSONAL_COLUMNS = {
    "leads": ("full_name", "failure_reason"),
    "contact_points": ("contact_value",),
    "purchases": ("phone", "customer_name"),
    "shipments": ("phone",),
    "audience": ("phone",),
    "report_rows": ("phone",),
    "control_groups": ("phone",),
    "call_lists": ("phone",),
    "call_log": ("phone",),
}
# SQL expressions for each table's phone and owner keys. Other tables use the `phone` column.
_BUYER_REFERENCES = {"phone": "phone", "owner": "'CONTACT:' || contact_id"}
_REFERENCES = {
    "leads": {"owner": "'LEAD:' || lead_id"},
    "contact_points": {
        "phone": "contact_value",
        "owner": "entity_id || ':' || element_id",
    },
    "purchases": _BUYER_REFERENCES,
    "shipments": _BUYER_REFERENCES,
}


@dataclass(frozen=True)
class Erasure:
    """The phones to erase and the affected leads and contacts. Both sets may be very large."""

    phones: KeyFilter
    owners: KeyFilter
    # Fingerprint that identifies this erasure without exposing phone numbers.
    signature: list[int]

    @classmethod
    def requested(
        cls,
        leads: DataFrame,
        contact_points: DataFrame,
        extra_phones: DataFrame | None = None,
        reason: str = REQUEST_REASON,
        max_owners: int = MAX_OWNERS,
    ) -> "Erasure":
        """Find leads that failed for `reason`, their phones, and all other owners of those phones.

        The placeholder phone is always excluded. Phones with more than `max_owners` owners are
        excluded unless listed in `extra_phones`. Erasure does not cascade via owners' other phones.
        """
        opt_out_leads = leads.where(F.col("failure_reason") == reason).select("lead_id")
        lead_filter = KeyFilter(opt_out_leads, "lead_id")
        entries = lead_filter.filter_input(
            phone_entries(contact_points, "lead_id")
        ).distinct()
        candidates = lead_filter.filter_result(entries).selectExpr(
            "phone", "false AS is_listed"
        )
        if extra_phones is not None:
            candidates = candidates.union(
                extra_phones.selectExpr("string(phone)", "true")
            )
        candidates = materialize(candidates.where(is_valid_phone()).distinct())

        phone_records = contact_points.where(
            F.col("entity_id").isin(*OWNER_ENTITIES.values())
        ).where("type_id = 'PHONE' AND element_id IS NOT NULL")
        key_exprs = [
            f"{expr} AS {name}" for name, expr in _REFERENCES["contact_points"].items()
        ]
        phone_owners = (
            KeyFilter(candidates, "phone")
            .filter_input(phone_records.selectExpr(*key_exprs))
            .distinct()
        )
        phone_owners = materialize(phone_owners)
        phones = materialize(
            candidates.join(phone_owners.groupBy("phone").count(), "phone", "left")
            .where(f"is_listed OR count <= {max_owners}")
            .select("phone")
            .distinct()
        )
        requesters = opt_out_leads.selectExpr(_REFERENCES["leads"]["owner"])
        affected = (
            phone_owners.join(phones, "phone", "left_semi")
            .select("owner")
            .union(requesters)
        )
        owners = materialize(affected.distinct())
        phone_filter, owner_filter, digest = run_concurrently(
            leads.sparkSession,
            lambda: KeyFilter(phones.toDF("_phone"), "_phone"),
            lambda: KeyFilter(owners.toDF("_owner"), "_owner"),
            lambda: owners.selectExpr("coalesce(bit_xor(xxhash64(owner)), 0)").first()[
                0
            ],
        )
        return cls(
            phone_filter,
            owner_filter,
            [phone_filter.row_count, owner_filter.row_count, digest],
        )

    def applied_to(self, df: DataFrame, table: str) -> DataFrame:
        """Null out the PII columns of `table` where the phone or owner matches, keeping all rows."""
        flagged, is_erased = df, F.lit(False)
        for name, expr in _REFERENCES.get(table, {"phone": "phone"}).items():
            key_filter = self.phones if name == "phone" else self.owners
            flagged = key_filter.mark(
                flagged.withColumn(f"_{name}", F.expr(expr)), f"_by_{name}"
            )
            is_erased |= F.col(f"_by_{name}")
        redacted_cols = {
            name: F.when(~is_erased, F.col(name)) for name in PERSONAL_COLUMNS[table]
        }
        return flagged.withColumns(redacted_cols).select(*df.columns)
