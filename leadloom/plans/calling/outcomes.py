"""Attribution of calls and orders to call list rows, and answer rates by call time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import hours_interval
from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rates import percent
from leadloom.operators.asof import asof_backward
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.ordered import with_window_measures, previous_row
from leadloom.settings import ORDER_WINDOW_HOURS

CALL_LIST_COLUMNS = (
    "row_id",
    "dealt_at",
    "phone",
    "campaign_mapped",
    "decision",
    "agent_id",
)
_ANSWERED_EXPR = "result <=> 'answered' AS answered"


def summarize_call_outcomes(
    call_lists: DataFrame,
    call_log: DataFrame,
    orders: DataFrame,
    follow_up_hours: int = ORDER_WINDOW_HOURS,
) -> DataFrame:
    """Summarize assigned, called, reached and converted rows, plus revenue, per agent and campaign.

    Each call or order is attributed to its phone's latest assignment within the preceding
    `follow_up_hours`, with ties broken by lowest `row_id`. A call counts only if the assigned agent
    made it. An order counts even if no call was made.
    """
    assignments = (
        call_lists.select(*CALL_LIST_COLUMNS).dropna().where("decision = 'call'")
    )
    calls = call_log.selectExpr(
        "phone", "started_at AS time", "agent_id AS caller", _ANSWERED_EXPR
    )
    sales = orders.selectExpr("phone", "order_date AS time", "price")
    events = calls.unionByName(sales, allowMissingColumns=True).where(
        "time IS NOT NULL"
    )
    row_expr = (
        "struct(~row_id AS precedence, dealt_at, agent_id, campaign_mapped) AS row"
    )
    timeline = assignments.selectExpr(
        "phone", "dealt_at AS time", row_expr
    ).unionByName(
        KeyFilter(assignments, "phone").filter_input(events), allowMissingColumns=True
    )
    group_keys = ["agent_id", "campaign_mapped"]
    metrics = {
        "called": "count_if(calls > 0)",
        "reached": "count_if(answers > 0)",
        "ordered": "count_if(orders > 0)",
        "calls": "sum(calls)",
        "orders": "sum(orders)",
        "revenue": "CAST(sum(revenue) AS decimal(28, 2))",
    }
    outcomes = (
        asof_backward(timeline, "phone", "time", "row")
        .where(F.col("time") <= F.col("row.dealt_at") + hours_interval(follow_up_hours))
        .select("row.*", "caller", "answered", "price")
        .groupBy(*group_keys, "dealt_at", "precedence")
        .agg(
            F.expr("count_if(caller = agent_id) AS calls"),
            F.expr("count_if(caller = agent_id AND answered) AS answers"),
            F.expr("count(price) AS orders"),
            F.expr("sum(price) AS revenue"),
        )
        .groupBy(*group_keys)
        .agg(*[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()])
    )
    return (
        assignments.groupBy(*group_keys)
        .agg(F.expr("count(*) AS dealt"))
        .join(outcomes, group_keys, "left")
        .selectExpr(
            *group_keys,
            "dealt",
            *[f"coalesce({name}, 0) AS {name}" for name in metrics],
        )
        .withColumn("order_pct", percent("ordered", "dealt"))
    )


def answer_rates(
    call_log: DataFrame, lookback_hours: int = ORDER_WINDOW_HOURS
) -> DataFrame:
    """Compute call counts and answer rates by weekday (Monday = 1), hour and `attempt` type.

    A call is `first` unless the phone's previous call was within `lookback_hours`. It is then a
    `follow_up` if that call was answered, and a `retry` if not. The placeholder phone is excluded.
    """
    valid_calls = call_log.where(is_valid_phone()).where("started_at IS NOT NULL")
    calls = with_window_measures(
        valid_calls.selectExpr("phone", "started_at", "call_id", _ANSWERED_EXPR),
        ["phone"],
        ["started_at", "call_id"],
        before=previous_row("started_at", "answered"),
    )
    is_repeat = F.col("started_at") <= F.col("before.started_at") + hours_interval(
        lookback_hours
    )
    attempt = F.when(is_repeat, F.expr("if(before.answered, 'follow_up', 'retry')"))
    return (
        calls.groupBy(
            F.expr("weekday(started_at) + 1 AS weekday"),
            F.expr("hour(started_at) AS hour"),
            attempt.otherwise("first").alias("attempt"),
        )
        .agg(F.expr("count(*) AS calls"), F.expr("count_if(answered) AS answered"))
        .withColumn("answer_pct", percent("answered", "calls"))
    )
