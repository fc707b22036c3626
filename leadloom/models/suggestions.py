"""Item-to-item product recommendations based on buyers' purchase sequences."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import timestamp_literal
from leadloom.functions.phones import is_valid_phone
from leadloom.operators.joins import lookup_join
from leadloom.sinks.exports import store
from leadloom.sinks.files import Folder
from leadloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HitRates:
    """Hit rates of the model and best-seller baseline among buyers who later bought a new product."""

    test_phones: int
    suggestions: float | None
    best_sellers: float | None


def filter_product_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have a valid phone, an order date and a product."""
    return orders.where(is_valid_phone()).where(
        "order_date IS NOT NULL AND product IS NOT NULL"
    )


def suggest_products(
    train_orders: DataFrame, top_k: int = 3, prior_strength: float = 20.0
) -> DataFrame:
    """Return each buyer's `bought` products and `top_k` others in `suggested` and `best_sellers`.

    Transitions are counted in both directions between consecutive first purchases, which needs one
    row per purchase rather than per pair. A candidate's score is the sum of its transition
    probabilities from the buyer's products. Each product is smoothed with `prior_strength`
    pseudocounts, distributed in proportion to sales.

    Buyers of the same products get the same recommendations, so only distinct baskets are scored.
    Products with no transition from a basket rank by sales, so only the best sellers among them can
    reach the top k and need scoring. Every array is bounded by the size of the product catalogue.
    """
    buyers = materialize(
        train_orders.groupBy("phone", "product")
        .agg(F.expr("min(order_date) AS since"))
        .groupBy("phone")
        .agg(
            F.expr("sort_array(collect_list(struct(since, product))).product AS bought")
        )
        .withColumn("basket", F.expr("to_json(sort_array(bought))"))
    )
    products, transitions = _fit_transition_model(buyers, prior_strength)
    sales_ranking = products.selectExpr(
        "sort_array(collect_list(struct(-buyers, product))).product"
    )
    top_sellers = F.slice(sales_ranking.scalar(), 1, F.size("bought") + top_k)
    baskets = materialize(
        buyers.selectExpr("basket", "sort_array(bought) AS bought")
        .distinct()
        .withColumn(
            "best_sellers", F.slice(F.array_except(top_sellers, "bought"), 1, top_k)
        )
    )
    basket_items = baskets.withColumn("product", F.explode("bought")).join(
        products, "product"
    )
    basket_weights = basket_items.groupBy("basket").agg(
        F.expr("sum(link_weight) AS weight")
    )
    ranked_candidates = "sort_array(collect_list(struct(-(observed + prior * weight), candidate))).candidate"
    suggestions = (
        basket_items.join(transitions, "product")
        .where("NOT array_contains(bought, candidate)")
        .selectExpr("basket", "candidate", "count * link_weight AS observed")
        .union(baskets.selectExpr("basket", "explode(best_sellers)", "0"))
        .groupBy("basket", "candidate")
        .agg(F.expr("sum(observed) AS observed"))
        .join(products.selectExpr("product AS candidate", "prior"), "candidate")
        .join(basket_weights, "basket")
        .groupBy("basket")
        .agg(F.expr(f"slice({ranked_candidates}, 1, {top_k}) AS suggested"))
        .join(baskets.drop("bought"), "basket")
    )
    return lookup_join(buyers, suggestions, "basket", "inner").drop("basket")


def hit_rates(
    suggestions: DataFrame, train_orders: DataFrame, test_orders: DataFrame
) -> HitRates:
    """Evaluate recommendations learned from `train_orders` against `test_orders`."""
    test_purchases = (
        test_orders.join(
            train_orders.select("product").distinct(), "product", "left_semi"
        )
        .groupBy("phone")
        .agg(F.expr("collect_set(product) AS later"))
    )
    test_buyers = suggestions.join(test_purchases, "phone").where(
        "size(array_except(later, bought)) > 0"
    )
    rate_exprs = [
        f"avg(int(arrays_overlap(later, {name})))"
        for name in ("suggested", "best_sellers")
    ]
    return HitRates(*test_buyers.selectExpr("count(*)", *rate_exprs).first())


def suggest_and_evaluate(
    orders: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on orders before `cutoff` and return one row per recommendation (`position` 1 is best).

    Write the `suggestions` and their holdout metrics (`hit_rates.json`) under `output_dir`.
    """
    orders = filter_product_orders(orders)
    before_cutoff = F.col("order_date") < timestamp_literal(cutoff)
    suggestions = store(
        suggest_products(orders.where(before_cutoff)), f"{output_dir}/suggestions"
    )
    rates = hit_rates(
        suggestions, orders.where(before_cutoff), orders.where(~before_cutoff)
    )
    Folder(orders.sparkSession, output_dir).write_json("hit_rates.json", asdict(rates))
    log.info("Suggestions in %s: %s", output_dir, rates)
    exploded = suggestions.selectExpr(
        "phone", "posexplode(suggested) AS (place, product)"
    )
    return exploded.selectExpr("phone", "place + 1 AS position", "product")


def _fit_transition_model(
    buyers: DataFrame, prior_strength: float
) -> tuple[DataFrame, DataFrame]:
    """Return the product statistics and transition counts that make up the model.

    Each `product` has its number of `buyers`, the `prior` pseudocount of transitions to it from any
    product, and a `link_weight`, the reciprocal of its smoothed transition total. The second table
    holds the observed `count` of transitions from each `product` to each `candidate`.
    """
    purchases = buyers.selectExpr(
        "bought", "posexplode(bought) AS (place, product)"
    ).selectExpr(
        "product",
        "array_compact(array(get(bought, place - 1), get(bought, place + 1))) AS beside",
    )
    total_purchases = buyers.selectExpr("sum(size(bought))").scalar()
    products = materialize(
        purchases.groupBy("product")
        .agg(F.expr("count(*) AS buyers"), F.expr("sum(size(beside)) AS all_links"))
        .withColumn("prior", prior_strength * F.col("buyers") / total_purchases)
        # Decimal sums do not depend on summation order, so tied scores stay exactly equal.
        .withColumn(
            "link_weight",
            (1 / (F.col("all_links") + prior_strength)).cast("decimal(22,18)"),
        )
    )
    transitions = purchases.selectExpr("product", "explode(beside) AS candidate")
    transition_count = F.expr("CAST(count(*) AS DECIMAL(13)) AS count")
    return products, transitions.groupBy("product", "candidate").agg(transition_count)
