"""Merging the leads, contacts and orders of one person into one best record.

Relatives share phones and offices share numbers, so a shared phone alone proves nothing. Two
named records are the same person if

- their names are equal and they share a clue: a phone, an e-mail address or a contact id;
- their names are equal and their phones differ in one digit; or
- they share a phone, and one name is a slip of the other (see `_typing_errors`).

Names are compared without case, accents or spacing, and phones in their normal form. Each rule
is a key to group by, and only names that share such a key are compared in pairs. A record without a
name joins the person who has most of the named records with one of its clues, but never joins two
people to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import normal_phone
from leadloom.functions.text import (
    name_key,
    remove_control_characters,
    normalize_whitespace,
)
from leadloom.operators.components import with_component
from leadloom.operators.joins import lookup_join, salted_join
from leadloom.operators.skew import hot_keys, find_hot_keys_per_table
from leadloom.plans.customers.contacts import find_similar_phone_sets
from leadloom.workspace import materialize

# In a shorter name, one letter makes another name rather than a typing error.
MIN_FUZZY_NAME_LENGTH = 8
# About the spellings that a household and its slips make. Each doubling beyond that makes chance
# likeness twice as likely, and asks for one more letter.
HOUSEHOLD_NAMES = 10
# A full name on this many phones is a real one rather than a slip.
MIN_PHONES_OF_REAL_NAME = 5
# Common Vietnamese given names, without their accents.
GIVEN_NAMES = (
    "an anh bao binh chau chi cuong dat diep duc dung duong duy giang ha hai han hang hanh hien "
    "hieu hoa hoai hoang hong hue hung huong huy huyen khanh khoa kien lam lan lien linh loan long "
    "ly mai minh my nam nga ngan ngoc nhi nhung oanh phong phuc phuong quan quang quynh son tam "
    "thai thang thanh thao thu thuy tien trang trinh trung tu tuan tung uyen van viet vy xuan yen"
).split()


def merge_customers(
    leads: DataFrame, contact_points: DataFrame, purchases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The best record of every person, and which `customer_id` each source `record` went into."""
    resolved = _resolve_entities(
        materialize(_extract_match_keys(leads, contact_points, purchases))
    )
    return _build_golden_records(resolved), resolved.where("clue = anchor").select(
        "record", "customer_id"
    )


def _extract_match_keys(
    leads: DataFrame, contact_points: DataFrame, purchases: DataFrame
) -> DataFrame:
    """A row per source `record` and `clue`, with the record's name and time.

    One clue of each record is its `anchor`. A record without any has its own id as its clue.
    """
    email = F.concat(F.lit("email:"), F.lower(normalize_whitespace("contact_value")))
    clue = F.when(F.col("type_id") == "PHONE", _phone_match_key("contact_value")).when(
        F.expr("type_id = 'EMAIL' AND contact_value LIKE '%_@_%'"), email
    )
    points = contact_points.where("element_id IS NOT NULL").withColumn("clue", clue)

    of_contacts = (
        points.where("entity_id = 'CONTACT'")
        .selectExpr("'contact:' || element_id AS record", "clue")
        .selectExpr("record", "explode(array(record, coalesce(clue, record))) AS clue")
        .distinct()
        .withColumn("anchor", F.col("record"))
    )

    lead_points = points.where("entity_id = 'LEAD'").selectExpr(
        "element_id AS lead_id", "clue"
    )
    clues = materialize(lead_points.distinct()).dropna()
    anchors = clues.groupBy("lead_id").agg(F.expr("min(clue) AS anchor"))
    anchored = leads.join(anchors, "lead_id", "left")
    of_leads = (
        salted_join(
            anchored, clues, "lead_id", "left", right_hot=hot_keys(clues, "lead_id")
        )
        .withColumn("record", F.expr("'lead:' || lead_id"))
        .selectExpr(
            "record",
            "coalesce(anchor, record) AS anchor",
            "coalesce(clue, record) AS clue",
            "full_name",
            "created_at AS seen_at",
        )
    )

    of_orders = (
        purchases.withColumn("record", F.expr("'order:' || order_id"))
        .withColumn("contact", F.expr("'contact:' || contact_id"))
        .withColumn(
            "anchor", F.coalesce(_phone_match_key("phone"), "contact", "record")
        )
        .selectExpr(
            "record",
            "anchor",
            "explode(array_distinct(array(anchor, coalesce(contact, anchor)))) AS clue",
            "customer_name",
            "order_date",
        )
    )

    tidy_name = normalize_whitespace(remove_control_characters("full_name"))
    named = of_leads.union(of_orders).withColumns(
        {"name": F.nullif(name_key("full_name"), F.lit("")), "full_name": tidy_name}
    )
    return named.unionByName(of_contacts, allowMissingColumns=True)


def _phone_match_key(phone: str) -> Column:
    return F.concat(F.lit("phone:"), normal_phone(phone))


def _match_key_value(clue: Column | str) -> Column:
    return F.regexp_replace(clue, r"\A\w+:", "")


def _node_id(clue: str) -> Column:
    """The node of the matching graph for a name with a clue. Records that share one are equal."""
    return F.md5(F.concat_ws("\n", "name", clue))


def _resolve_entities(clues: DataFrame) -> DataFrame:
    """Add `customer_id`, which the records of one person share."""
    named = clues.where("name IS NOT NULL").withColumn("node", _node_id("anchor"))
    spellings = materialize(
        named.where("clue LIKE 'phone:%'")
        .select("name", "clue")
        .distinct()
        .select(
            "name",
            _match_key_value("clue").alias("phone"),
            _node_id("clue").alias("node"),
        )
    )
    same_record = named.where("clue <> anchor").select("node", _node_id("clue"))
    near_phones = find_similar_phone_sets(spellings, "name", "node").selectExpr(
        "phones[0].node", "explode(phones.node)"
    )
    edges = same_record.union(near_phones).union(_find_typo_edges(named, spellings))
    people = with_component(named, "node", edges).withColumnRenamed(
        "component", "customer_id"
    )
    people = materialize(people.drop("node"))
    return people.unionByName(
        _resolve_unnamed_records(clues.where("name IS NULL"), people)
    )


def _find_typo_edges(named: DataFrame, spellings: DataFrame) -> DataFrame:
    """Edges from a mistyped name to the one on its phone that was meant.

    A name is taken for a slip only if it is like exactly one other, so likeness never chains. That
    one must be better attested; or else like no third, and too long to be alike by chance among as
    many names as the phone has.
    """
    likes = materialize(
        _find_similar_names(_find_typo_candidates(named, spellings))
        .groupBy("slip")
        .agg(
            F.expr("min(meant) AS meant"),
            F.expr("min(meant) = max(meant) AS is_sole"),
            F.expr("every(is_outweighed) AS is_outweighed"),
            F.expr("every(is_long) AS is_long"),
        )
        .where("is_sole")
    )
    mutual = likes.selectExpr("slip AS meant", "is_long AS is_other_long")
    both = likes.join(mutual, "meant", "left")
    return both.where("is_outweighed OR is_long AND is_other_long").select(
        "slip", "meant"
    )


def _find_typo_candidates(named: DataFrame, spellings: DataFrame) -> DataFrame:
    """Each `phone` and `name` that a typing error is possible in, with the evidence about it."""
    shared = (
        spellings.groupBy("phone").agg(F.expr("count(*) AS names")).where("names > 1")
    )
    on_phones = named.where("clue LIKE 'phone:%'").withColumn(
        "phone", _match_key_value("clue")
    )
    is_long = F.length("name") >= MIN_FUZZY_NAME_LENGTH + F.log2(
        F.col("names") / HOUSEHOLD_NAMES
    )
    members = materialize(
        lookup_join(on_phones, shared, "phone", "inner")
        .where(F.length("name") >= MIN_FUZZY_NAME_LENGTH)
        .select(
            "record",
            "phone",
            "name",
            _node_id("clue").alias("node"),
            is_long.alias("is_long"),
        )
    )
    emails = (
        named.where("clue LIKE 'email:%'")
        .groupBy("record")
        .agg(F.expr("min(clue) AS email"))
    )
    spread = spellings.groupBy("name").agg(
        F.expr(f"count(*) >= {MIN_PHONES_OF_REAL_NAME} AS real")
    )
    names = materialize(
        lookup_join(members, emails, "record")
        .groupBy("phone", "name", "node", "is_long")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("array(min(email), max(email)) AS emails"),
        )
    )
    given = F.substring_index("name", " ", -1)
    return lookup_join(names, spread, "name").withColumn(
        "given", F.when(given.isin(GIVEN_NAMES), given)
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """The pairs on one phone with a letter missing, wrong or out of place, in both orders.

    Such names become equal if each loses a letter at most, so they meet in groups that the length
    of a name and its alphabet bound, however many a phone has. They are not alike if both are real
    names, or if their given names or their e-mail addresses differ.
    """
    alike = """a.name <> b.name
        AND CASE levenshtein(a.name, b.name, 2)
            WHEN 1 THEN true
            WHEN 2 THEN array_sort(split(a.name, '')) = array_sort(split(b.name, ''))
        END
        AND NOT (a.real AND b.real)
        AND (a.given = b.given) IS NOT FALSE
        AND arrays_overlap(a.emails, b.emails) IS NOT FALSE"""
    names = materialize(names)
    shortened = "transform(sequence(1, length(name) + 1), i -> xxhash64(overlay(name, '', i, 1)))"
    groups = (
        names.selectExpr(
            "node", "phone", f"explode(array_distinct({shortened})) AS rest"
        )
        .groupBy("phone", "rest")
        .agg(F.expr("sort_array(collect_list(node)) AS nodes"))
        .where("size(nodes) > 1")
        .selectExpr("md5(string(nodes)) AS group", "explode(nodes) AS node")
        .distinct()
    )
    return (
        groups.join(names, "node")
        .groupBy("group")
        .agg(F.collect_list(F.struct(*names.columns)).alias("names"))
        .selectExpr("names", "explode(names) AS a")
        .selectExpr("a", f"explode(filter(names, b -> {alike})) AS b")
        .withColumn("is_outweighed", F.expr("b.records > a.records"))
        .selectExpr("a.node AS slip", "b.node AS meant", "is_outweighed", "a.is_long")
    )


def _resolve_unnamed_records(nameless: DataFrame, people: DataFrame) -> DataFrame:
    """Add `customer_id` to records without a name.

    One that points to no named person goes with the other nameless records that have the same
    unclaimed phone, address or contact id.
    """
    owners = (
        people.groupBy("clue", "customer_id")
        .count()
        .groupBy("clue")
        .agg(
            F.expr("max(struct(count, customer_id)) AS owner"),
            F.expr("sum(count) AS claims"),
        )
        # A number that many people use, like an office's, points to none of them.
        .withColumn("owner", F.expr("if(2 * owner.count > claims, owner, NULL)"))
    )
    unclaimed = "max(clue) FILTER (WHERE claims IS NULL)"
    choice = f"coalesce(max(owner).customer_id, md5(coalesce({unclaimed}, record))) AS customer_id"
    hot_clues, hot_records = find_hot_keys_per_table(
        (nameless, "clue"), (nameless, "record")
    )
    claimed = salted_join(
        nameless.select("record", "clue"), owners, "clue", "left", hot_clues
    )
    chosen = claimed.groupBy("record").agg(F.expr(choice))
    return salted_join(nameless, chosen, "record", left_hot=hot_records)


def _build_golden_records(resolved: DataFrame) -> DataFrame:
    """One row per person, with the name, phone and address that most of their records give.

    Ties go to the value seen last. Of a name's spellings, mixed case and then accents win.
    """
    sources = {"leads": "lead", "contacts": "contact", "orders": "order"}
    names = resolved.where("clue = anchor").selectExpr(
        "customer_id", "'name:' || name AS choice", "full_name", "seen_at", "record"
    )
    details = resolved.where("clue LIKE ANY ('phone:%', 'email:%')").selectExpr(
        "customer_id", "clue AS choice", "seen_at"
    )
    accents = "octet_length(full_name) - length(full_name)"
    votes = (
        names.unionByName(details, allowMissingColumns=True)
        .groupBy("customer_id", "choice")
        .agg(
            F.expr(
                f"max(struct(full_name <> upper(full_name), {accents}, full_name)) AS best"
            ),
            F.expr("count(*) AS votes"),
            F.expr("min(seen_at) AS first_seen"),
            F.expr("max(seen_at) AS last_seen"),
            *[
                F.expr(f"count_if(record LIKE '{kind}:%') {name}")
                for name, kind in sources.items()
            ],
        )
    )

    def winner(value: str, kind: str) -> Column:
        among = f"FILTER (WHERE choice LIKE '{kind}:%')"
        return F.expr(f"max_by({value}, struct(votes, last_seen, choice)) {among}")

    return votes.groupBy("customer_id").agg(
        winner("best.full_name", "name").alias("full_name"),
        _match_key_value(winner("choice", "phone")).alias("phone"),
        _match_key_value(winner("choice", "email")).alias("email"),
        *[F.sum(name).alias(name) for name in sources],
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )
