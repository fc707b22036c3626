"""Customer views and data quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.customers import profiles, quality
from leadloom.plans.customers.contacts import phone_entries
from leadloom.plans.orders.status import qualifying_orders
from leadloom.sources.tables import Sources


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per phone with its leads, deals, orders, revenue and products."""
    sources = Sources(spark, data_dir)
    orders = qualifying_orders(sources.purchases, sources.packages)
    return profiles.build_phone_profiles(
        sources.leads, sources.deals, sources.contact_points, orders
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts and leads into households by shared phones and email addresses."""
    return profiles.cluster_households(Sources(spark, data_dir).contact_points)


def crm_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each join between CRM tables would drop or duplicate."""
    sources = Sources(spark, data_dir)
    table_names = (
        "stage_history",
        "leads",
        "deals",
        "shipments",
        "purchases",
        "packages",
        "campaigns",
    )
    tables = {name: getattr(sources, name) for name in table_names}
    return quality.audit_foreign_keys(
        tables | {"contact_phones": phone_entries(sources.contact_points, "contact_id")}
    )


def frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholder, test and office numbers: those in at least 1 in 2,000 phone rows."""
    sources = Sources(spark, data_dir)
    tables = (
        sources.purchases,
        sources.shipments,
        sources.audience,
        sources.report_rows,
    )
    entries = sources.contact_points.where("type_id = 'PHONE'").select("contact_value")
    frequent = quality.find_frequent_values(
        [entries, *[table.select("phone") for table in tables]]
    )
    return frequent.toDF("phone", "approx_count", "total_rows")


def match_audience_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match audience phones to known phones, either exactly or after normalization."""
    sources = Sources(spark, data_dir)
    contacts = sources.contact_points.where(
        "entity_id = 'CONTACT' AND type_id = 'PHONE'"
    )
    known_phones = sources.purchases.select("phone").union(
        contacts.select("contact_value")
    )
    return quality.match_phones(sources.audience, known_phones)
