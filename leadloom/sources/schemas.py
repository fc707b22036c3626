"""Schemas for all input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "stages": _table(
        status_row_id=ID,
        category_id=CODE,
        entity_id=TEXT,
        status_id=TEXT,
        stage_name=TEXT,
        stage_sort=CODE,
    ),
    "campaigns": _table(campaign_id=ID, campaign_name=TEXT, level2=TEXT, level3=TEXT),
    "packages": _table(
        package_id=ID,
        package_name=TEXT,
        category_id=CODE,
        product=TEXT,
        product_group=TEXT,
        product_name_sms=TEXT,
        category_status=CODE,
    ),
    "leads": _table(
        lead_id=ID,
        full_name=TEXT,
        created_at=TIME,
        status_id=TEXT,
        agent_id=ID,
        agent_login=TEXT,
        campaign_id=ID,
        sub_status=TEXT,
        failure_reason=TEXT,
        distributor=TEXT,
        call_count=CODE,
        distributed_at=TIME,
        student_class=TEXT,
        deal_id=ID,
    ),
    "deals": _table(
        deal_id=ID,
        contact_id=ID,
        category_id=CODE,
        stage_id=TEXT,
        created_at=TIME,
        campaign_id=ID,
        shipment_id=ID,
        utm_content=TEXT,
    ),
    "stage_history": _table(history_id=ID, deal_id=ID, stage_id=TEXT, entered_at=TIME),
    "contact_points": _table(
        entity_id=TEXT, element_id=ID, type_id=TEXT, contact_value=TEXT
    ),
    "purchases": _table(
        order_id=ID,
        phone=TEXT,
        order_date=TIME,
        price=MONEY,
        package_id=ID,
        campaign_name=TEXT,
        customer_name=TEXT,
        contact_id=ID,
        child_id=ID,
        group_id=ID,
    ),
    "shipments": _table(
        shipment_id=ID,
        order_id=ID,
        campaign_id=ID,
        phone=TEXT,
        freeze_price=MONEY,
        order_date=TIME,
        current_order_date=TIME,
        table_source=TEXT,
        shipment_modified_date=TIME,
        created_by_id=ID,
        deal_sales_id=ID,
        shipment_assigned_by_id=ID,
        revenue_department_id=ID,
        shipment_category_id=ID,
        contact_id=ID,
        deal_funnel_id=ID,
        crm1_department_id=ID,
        crm3_sales_id=ID,
        crm1_package_id=ID,
        deal_sales_created_date=TIME,
        deal_sales_assigned_date=TIME,
        shipment_created_date=TIME,
        created_date=TIME,
        created_at=TIME,
        close_deal_date=TIME,
        crm1_updated_at=TIME,
        crm3_opportunity=MONEY,
        current_price=MONEY,
        won_in_day=CODE,
        is_won_by_first_assign=CODE,
        is_unique_order_id=CODE,
        is_contact_test=CODE,
        shipment_data_type=TEXT,
        deal_shipment_stage=TEXT,
        order_freeze_status=TEXT,
        order_current_status=TEXT,
        shipment_source_id=TEXT,
        group_status=TEXT,
        shipment_sales_department=TEXT,
        campaign_name=TEXT,
        ship_code=TEXT,
        username=TEXT,
        deal_sales_distributor=TEXT,
    ),
    "audience": _table(row_id=ID, phone=TEXT, tier=TEXT),
    "report_rows": _table(
        row_id=ID, sheet=TEXT, happened_at=TIME, campaign_name=TEXT, phone=TEXT
    ),
    "workbooks": _table(
        file_path=TEXT, kind=TEXT, uploaded_at=TIME, file_bytes=BinaryType()
    ),
    "control_groups": _table(
        row_id=ID,
        drawn_at=TIME,
        campaign_name=TEXT,
        phone=TEXT,
        held_back=BooleanType(),
    ),
    "call_lists": _table(
        row_id=ID,
        dealt_at=TIME,
        phone=TEXT,
        campaign_mapped=TEXT,
        decision=TEXT,
        agent_id=ID,
    ),
    "call_log": _table(
        call_id=ID,
        started_at=TIME,
        agent_id=ID,
        phone=TEXT,
        result=TEXT,
        talk_seconds=CODE,
    ),
}
