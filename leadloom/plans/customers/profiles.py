"""Per-phone customer profiles and household clustering of contacts and leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import is_valid_phone
from leadloom.operators.components import with_component
from leadloom.operators.joins import lookup_join
from leadloom.plans.customers.contacts import OWNER_ENTITIES, join_owner_phones
from leadloom.workspace import materialize


def build_phone_profiles(
    leads: DataFrame, deals: DataFrame, contact_points: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate leads, deals, qualifying `orders` and first/last seen times per phone."""
    seen_exprs = ["created_at AS first_seen", "created_at AS last_seen"]
    per_lead = leads.selectExpr("lead_id", "1L AS leads", *seen_exprs)
    per_contact = deals.groupBy("contact_id").agg(
        F.expr("count(*) AS deals"),
        F.expr("min(created_at) AS first_seen"),
        F.expr("max(created_at) AS last_seen"),
    )
    per_order = (
        orders.where("phone IS NOT NULL")
        .withColumnRenamed("order_date", "created_at")
        .selectExpr(
            "phone", "1L AS orders", "price AS revenue", "product_group", *seen_exprs
        )
    )
    activity = per_order
    for owners, owner_col in ((per_lead, "lead_id"), (per_contact, "contact_id")):
        by_phone = join_owner_phones(owners, contact_points, owner_col).drop(owner_col)
        activity = activity.unionByName(by_phone, allowMissingColumns=True)
    sum_cols = ("leads", "deals", "orders", "revenue")
    return activity.groupBy("phone").agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols],
        F.expr("sort_array(collect_set(product_group)) AS product_groups"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def cluster_households(contact_points: DataFrame) -> DataFrame:
    """Cluster contacts and leads into connected components by shared phones and emails.

    Each cluster is identified by its lowest contact ID, or lowest lead ID if it has no contacts.

    Graph vertices are contact values, not owners: each owner links its values to their minimum,
    the anchor. Most owners have a single value and add no edge, however many others share it.
    """
    owner_keys = ["entity_id", "element_id"]
    has_value = F.expr("type_id IN ('PHONE', 'EMAIL') AND trim(contact_value) <> ''")
    is_linkable = has_value & is_valid_phone("contact_value")
    match_key = F.expr(
        "type_id || if(type_id = 'EMAIL', lower(trim(contact_value)), contact_value)"
    )
    owner_values = (
        contact_points.where(F.col("entity_id").isin(*OWNER_ENTITIES.values()))
        .where("element_id IS NOT NULL")
        .select(
            *owner_keys,
            F.concat(*owner_keys).alias("owner"),
            F.when(is_linkable, match_key).alias("value"),
        )
    )
    owners = materialize(
        owner_values.groupBy(*owner_keys).agg(
            F.coalesce(F.min("value"), F.concat(*owner_keys)).alias("anchor"),
            F.expr("min(value) < max(value) AS has_several"),
        )
    )
    multi_value_owners = owners.where("has_several").select(
        F.concat(*owner_keys).alias("owner"), "anchor"
    )
    edges = lookup_join(
        owner_values.select("owner", "value").dropna(),
        multi_value_owners,
        "owner",
        "inner",
    )
    members = materialize(
        with_component(owners, "anchor", edges.select("value", "anchor"))
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(element_id) FILTER (WHERE entity_id = 'CONTACT') AS first_contact"),
        F.expr("min(element_id) AS first_id"),
        F.expr("count(*) AS cluster_size"),
    )
    return lookup_join(members, clusters, "component", "inner").selectExpr(
        *owner_keys,
        "if(first_contact IS NULL, 'LEAD', 'CONTACT') AS root_entity",
        "coalesce(first_contact, first_id) AS root_id",
        "cluster_size",
    )
