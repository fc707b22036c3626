"""Lead rosters, repeat detection and typo detection by phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import (
    hours_interval,
    latest_first_sort_keys,
    seconds_between,
)
from leadloom.functions.phones import PHONE_DIGITS
from leadloom.functions.text import name_key
from leadloom.operators.joins import repeat_rows, salted_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.ordered import with_window_measures, previous_row, running_sum
from leadloom.operators.skew import hot_keys
from leadloom.plans.customers.contacts import (
    find_similar_phone_sets,
    phone_entries,
    join_owner_phones,
)
from leadloom.session import run_concurrently
from leadloom.settings import CAMPAIGN_FAMILY
from leadloom.sources.tables import Sources
from leadloom.workspace import materialize

ROSTER_COLUMNS = (
    "lead_id",
    "full_name",
    "created_at",
    "status_id",
    "recency_rank",
    "level2",
    "level3",
    "campaign_name",
    "phone",
    "sub_status",
    "failure_reason",
    "campaign_id",
    "distributor",
    "call_count",
    "distributed_at",
    "student_class",
)


def build_family_roster(
    leads: DataFrame,
    campaigns: DataFrame,
    contact_points: DataFrame,
    family: str = CAMPAIGN_FAMILY,
) -> DataFrame:
    """Return a campaign family's leads, one row per phone entry, ranked newest first per phone.

    Rows are not deduplicated, and leads without a phone are ranked together. Ranking uses only
    IDs, timestamps and phones, with duplicates collapsed into one weighted row; wide text columns
    are joined last. Phones of leads in other families are filtered out at scan time.
    """
    family_leads = leads.join(campaigns.where(F.col("level2") == family), "campaign_id")
    entries = phone_entries(contact_points, "lead_id")
    hot_leads, family_filter = run_concurrently(
        leads.sparkSession,
        lambda: hot_keys(entries, "lead_id"),
        lambda: KeyFilter(family_leads, "lead_id"),
    )
    family_entries = family_filter.filter_input(entries)
    phone_counts = family_entries.groupBy("lead_id", "phone").agg(
        F.expr("count(*) AS copies")
    )
    lead_phones = salted_join(
        family_leads.select("lead_id", "created_at"),
        phone_counts,
        "lead_id",
        "left",
        right_hot=hot_leads,
    )
    ranked = with_window_measures(
        materialize(lead_phones.fillna({"copies": 1})),
        ["phone"],
        latest_first_sort_keys("created_at", "lead_id"),
        last_rank=running_sum(F.col("copies")),
    )
    roster = salted_join(
        ranked.drop("created_at"), family_leads, "lead_id", left_hot=hot_leads
    )
    return (
        repeat_rows(roster, "copies", spread=bool(hot_leads))
        .withColumn("recency_rank", F.expr("last_rank - copy_no"))
        .select(*ROSTER_COLUMNS)
    )


def filter_sources_by_family(sources: Sources, family: str) -> Sources:
    """Filter `sources` to a campaign family's leads and their contact points."""
    if not sources.needs_copy("leads", "contact_points"):
        return sources
    campaign_filter = KeyFilter(
        sources.campaigns.where(F.col("level2") == family), "campaign_id"
    )
    sources = sources.narrowed("leads", "campaign_id", campaign_filter)
    if not sources.needs_copy("contact_points"):
        return sources
    lead_filter = KeyFilter(campaign_filter.filter_input(sources.leads), "lead_id")
    return sources.narrowed("contact_points", "element_id", lead_filter)


def repeats(
    leads: DataFrame, contact_points: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Return leads created at most `within_hours` after the previous lead with the same phone."""
    dated_leads = leads.where("created_at IS NOT NULL").select(
        "lead_id", "created_at", "campaign_id"
    )
    leads_with_previous = with_window_measures(
        materialize(join_owner_phones(dated_leads, contact_points, "lead_id")),
        ["phone"],
        ["created_at", "lead_id"],
        before=previous_row(*dated_leads.columns),
    )
    is_repeat = F.col("created_at") <= F.col("before.created_at") + hours_interval(
        within_hours
    )
    return leads_with_previous.where(is_repeat).select(
        "phone",
        "lead_id",
        F.expr("before.lead_id AS previous_lead_id"),
        seconds_between("before.created_at", "created_at").alias("gap_seconds"),
        F.expr("(before.campaign_id = campaign_id) IS TRUE AS same_campaign"),
    )


def find_similar_phone_pairs(leads: DataFrame, contact_points: DataFrame) -> DataFrame:
    """Return all phone pairs that share a lead name and differ in exactly one digit.

    `leads_a` and `leads_b` count the leads with that name for each of the two phones.
    """
    lead_names = leads.select("lead_id", name_key("full_name").alias("name_key"))
    well_formed = contact_points.where(
        F.col("contact_value").rlike(rf"\A\d{{{PHONE_DIGITS}}}\z")
    )
    phone_counts = (
        join_owner_phones(lead_names, well_formed, "lead_id")
        .groupBy("name_key", "phone")
        .agg(F.expr("count_if(name_key <> '') AS leads"))
        .where("leads > 0")
    )
    # Each set has at most ten phones, which bounds the fan-out of exploding it into pairs.
    return (
        find_similar_phone_sets(phone_counts, "name_key", "leads")
        .selectExpr("*", "posexplode(phones) AS (place, a)")
        .selectExpr("*", "explode(slice(phones, place + 2, size(phones))) AS b")
        .selectExpr(
            "name_key",
            "a.phone AS phone_a",
            "b.phone AS phone_b",
            "digit_no",
            "a.leads AS leads_a",
            "b.leads AS leads_b",
        )
    )
