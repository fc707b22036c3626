"""Small input tables with ties, nulls, duplicates, hot keys and edge-case strings.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.workbook_files import ods_file, xlsx_file

HOT_PHONE = "0900000001"
PHONES = [
    *[f"09000000{number:02d}" for number in range(2, 26)],
    "0000000000",
    "+84900000002",
    "900000003",
    "900000004.0",
    "0900 000 005",
    "0900000006\x0b",
    "0977777777.0",
    "84123456789",
    "ask later",
    "",
    " ",
]
CAMPAIGN_NAMES = [
    "Shop_Demo_Team_North_c1",
    "shop_demo_team_north_c1",
    "Shop_Consult_Demo_nobuy_Lead_c1",
    "Shop_Consult-Demo_ISBUY_Edu_deal_c2",
    "Shop_Mixed_NoBuy_isbuy",
    "Shop_Pilot 50%/A=B",
    "Shop_Sách_🎁_" + "dài" * 15,
    "Ａ sorts before the emoji",
    "🎁",
    "",
]
NAMES = ["Đỗ Văn An", "DO  VAN AN\x08", "Dỗ Văn An ", "Lê Hà", "", "\t"]
REASONS = [
    "No answer",
    " no ANSWER\x0b",
    'say "no", \\ later\r\nbye',
    "\x01",
    "Đắt",
    *"abcd",
]
REASONS += ["Asked us not to call"]
PRODUCT_GROUPS = [
    "Edu",
    "Babi",
    "Tutor",
    " tutor ",
    "Tutor for BABI\x1f",
    "Math",
    "Đọc",
    None,
]
STAGES = [
    ("DEAL_STAGE_11", 11, "C11:NEW", "New", 10),
    ("DEAL_STAGE_11", 11, "C11:ASSIGNED", "Assigned", 20),
    ("DEAL_STAGE_11", 11, "C11:DIALED", "L1 Dialed", 30),
    ("DEAL-STAGE", 11, "C11:DIALED", None, 45),
    ("DEAL_STAGE_11", 11, "C11:TRIAL", "L5 Trial", 70),
    ("DEAL_STAGE_11", 11, None, "\x1c L5 Again\x0b", 70),
    ("DEAL_STAGE_11", 11, "C11:HAGGLE", "l6 price", 85),
    ("DEAL_STAGE_11", 11, "C11:WON", "L8 Paid", 100),
    ("DEAL_STAGE_11", 11, "C11:LOSE", "Lost", 110),
    ("DEAL_STAGE_11", 11, "C11:PARKED", "Parked", None),
    ("deal_stage_11", 11, "C11:LOSE", "L7 Old", 90),
    ("DEAL_STAGE_12", 12, "C11:NEW", "L6 Care", 80),
    (None, None, "C11:NEW", "L6 Stray", 80),
]
# Boundary cases: year end, a Monday, a daylight saving time transition and job cutoff dates.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 30),
    datetime(2025, 2, 15),
    datetime(2025, 3, 1),
    datetime(2025, 4, 1),
    datetime(2025, 6, 17),
]
OFFSET_SECONDS = [
    0,
    0,
    -1,
    1,
    1800,
    1801,
    3600,
    86400,
    86401,
    336 * 3600,
    336 * 3600 + 1,
    720 * 3600,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, with about 10% nulls and a third of rows on hot keys."""
    rng = random.Random(seed)

    def sample(values, hot_key=None):
        if hot_key is not None and rng.random() < 1 / 3:
            return hot_key
        return None if rng.random() < 0.1 else rng.choice(list(values))

    def sample_timestamp():
        return sample(
            timestamp + timedelta(seconds=s)
            for timestamp in TIMESTAMPS
            for s in OFFSET_SECONDS
        )

    def sample_phone():
        return sample(PHONES, HOT_PHONE)

    def make_ids(count):
        return [-(2**63), 2**63 - 1, *range(-1, count - 3)]

    def sample_price():
        return sample(["100.50", "100.50", "0.01", "999999999999.99", "0", "-5"])

    def add_duplicates(rows):
        return rows + rng.sample(rows, 10) + rows[:1] * 25

    def make_workbook_row(index):
        kind, header = rng.choice(
            [
                ("audience", ["phone", "cap"]),
                ("assignments", ["NGAY_CHIA", "CAMPAIGN_NAME"]),
                ("conversions", ["CURRENT_ORDER_DATE", "CAMPAIGN"]),
            ]
        )
        sample_first_cell = (
            (lambda: sample(PHONES[:28])) if kind == "audience" else sample_timestamp
        )
        rows = [
            header,
            *[
                [sample_first_cell(), sample(CAMPAIGN_NAMES)]
                for _ in range(rng.choice([0, 5, 60]))
            ],
        ]
        suffix, build_file = rng.choice([("xlsx", xlsx_file), ("ods", ods_file)])
        return {
            "file_path": f"{kind}/{index}.{suffix}",
            "kind": kind,
            "uploaded_at": TIMESTAMPS[-1],
            "file_bytes": build_file(rows)[: 100 if index == 0 else None],
        }

    stage_ids = [*{stage[2]: None for stage in STAGES if stage[2]}, "UNKNOWN"]
    stage_columns = (
        "entity_id",
        "category_id",
        "status_id",
        "stage_name",
        "stage_sort",
    )
    campaign_families = ["Partner Demo", "Partner Demo", "partner demo", "Gọi lại", ""]
    return {
        "stages": [
            {"status_row_id": i, **dict(zip(stage_columns, row))}
            for i, row in enumerate(STAGES)
        ],
        "campaigns": [
            {
                "campaign_id": i,
                "campaign_name": CAMPAIGN_NAMES[0] if i < 2 else sample(CAMPAIGN_NAMES),
                "level2": campaign_families[0] if i < 2 else sample(campaign_families),
                "level3": sample(["Teams", "Spring"]),
            }
            for i in range(14)
        ],
        "packages": [
            {
                "package_id": i,
                "package_name": ["Junior", None, "Unit 12m", "Club"][min(i, 3)],
                "product": f"product {i % 9}" if i % 11 else None,
                "product_group": PRODUCT_GROUPS[i % len(PRODUCT_GROUPS)],
                "category_status": {3: 0, 4: None}.get(i, 1),
            }
            for i in range(24)
        ],
        "leads": [
            {
                "lead_id": i,
                "full_name": sample(NAMES),
                "created_at": sample_timestamp(),
                "status_id": sample(["NEW", "CONVERTED", "JUNK", "converted"]),
                "agent_id": sample(range(5)),
                "agent_login": sample(["an", "Binh", "đan"]),
                "campaign_id": sample(range(16), 0),
                "failure_reason": sample(REASONS),
                "distributor": sample(["auto", "Auto", ""]),
                "call_count": sample([0, 3, 2**31 - 1]),
                "distributed_at": sample_timestamp(),
                "student_class": sample(["1", " Lớp 2 ", "#3", "\\N"]),
                "deal_id": sample(make_ids(110), 1),
            }
            for i in make_ids(150)
        ],
        "deals": [
            {
                "deal_id": i,
                "contact_id": sample(make_ids(40), 1),
                "category_id": 11 if i == 1 else sample([11, 11, 11, 12]),
                "stage_id": sample(stage_ids),
                "created_at": sample_timestamp(),
                "campaign_id": sample(range(16), 0),
                "shipment_id": 2 if i == 1 else sample(make_ids(60), 1),
                "utm_content": sample(["owl", "Owl", ""]),
            }
            for i in make_ids(100)
        ],
        "stage_history": [
            {
                "history_id": i,
                "deal_id": sample(make_ids(110), 1),
                "stage_id": sample(stage_ids),
                "entered_at": sample_timestamp(),
            }
            for i in range(900)
        ],
        "contact_points": add_duplicates(
            [
                {
                    "entity_id": "LEAD",
                    "element_id": 5,
                    "type_id": "PHONE",
                    "contact_value": HOT_PHONE,
                }
            ]
            + [
                {
                    "entity_id": sample(
                        ["LEAD", "LEAD", "CONTACT", "CONTACT", "COMPANY"]
                    ),
                    "element_id": sample(make_ids(rng.choice([40, 160])), 1),
                    "type_id": sample(["PHONE"] * 8 + ["EMAIL", "IM"]),
                    "contact_value": sample(
                        [sample_phone()] * 12 + ["an@example.org", " AN@example.org "]
                    ),
                }
                for _ in range(600)
            ]
        ),
        "purchases": [
            {
                "order_id": i,
                "phone": sample_phone(),
                "order_date": sample_timestamp(),
                "price": sample_price(),
                "package_id": sample(range(25)),
                "campaign_name": sample(CAMPAIGN_NAMES),
                "customer_name": sample(NAMES),
                "contact_id": sample(make_ids(40)),
                "group_id": sample(range(3)),
            }
            for i in make_ids(400)
        ],
        "shipments": add_duplicates(
            [
                {
                    "shipment_id": 7,
                    "campaign_id": 0,
                    "freeze_price": "1",
                    "table_source": "FREEZE",
                }
            ]
            + [
                {
                    "shipment_id": sample(make_ids(70), 1),
                    "order_id": sample([*make_ids(30), 999], 1),
                    "campaign_id": sample(range(16), 0),
                    "phone": sample_phone(),
                    "freeze_price": sample_price(),
                    "order_date": sample(TIMESTAMPS[:2]),
                    "current_order_date": sample(TIMESTAMPS[:3]),
                    "table_source": rng.choice(
                        ["FREEZE", "FREEZE", "TODAY", "ARCHIVE"]
                    ),
                    "shipment_modified_date": sample(TIMESTAMPS[:2]),
                    "campaign_name": sample(CAMPAIGN_NAMES),
                    "ship_code": sample("xyz"),
                }
                for _ in range(200)
            ]
        ),
        "audience": [
            {
                "row_id": i,
                "phone": sample_phone(),
                "tier": sample(["1", "2", "1.0", "2\x00 ", ""]),
            }
            for i in make_ids(120)
        ],
        "report_rows": [
            {
                "row_id": i,
                "sheet": rng.choice(
                    ["assignments"] * 7 + ["conversions"] * 2 + ["notes"]
                ),
                "happened_at": sample_timestamp(),
                "campaign_name": sample(CAMPAIGN_NAMES, CAMPAIGN_NAMES[2]),
                "phone": sample_phone(),
            }
            for i in range(700)
        ]
        + [
            {
                "row_id": 700,
                "sheet": "assignments",
                "happened_at": datetime(2019, 3, 4),
            },
            {
                "row_id": 701,
                "sheet": "conversions",
                "happened_at": datetime(2024, 12, 17),
                "campaign_name": "isbuy with orders only",
                "phone": PHONES[0],
            },
        ],
        "workbooks": [make_workbook_row(index) for index in range(12)],
        "control_groups": [
            {
                "row_id": i,
                "drawn_at": sample_timestamp(),
                "campaign_name": sample(CAMPAIGN_NAMES, CAMPAIGN_NAMES[2]),
                "phone": sample_phone(),
                "held_back": sample([True, False, False]),
            }
            for i in range(150)
        ],
        "call_lists": [
            {
                "row_id": i,
                "dealt_at": sample_timestamp(),
                "phone": sample_phone(),
                "campaign_mapped": sample(CAMPAIGN_NAMES, CAMPAIGN_NAMES[2]),
                "decision": sample(["call", "call", "call", "Call", "repeat"]),
                "agent_id": sample(range(4)),
            }
            for i in make_ids(200)
        ],
        "call_log": [
            {
                "call_id": i,
                "started_at": sample_timestamp(),
                "agent_id": sample(range(4)),
                "phone": sample_phone(),
                "result": sample(["answered", "answered", "Answered ", "busy"]),
            }
            for i in make_ids(400)
        ],
    }
