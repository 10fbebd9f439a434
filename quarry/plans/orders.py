"""Order-line reports: line amounts, totals per area, per day, per item and per order.

Money stays exact: prices are DECIMAL(18,2), amounts DECIMAL(38,2), and rounding (half to
even) happens once, at the end. Rows with a null area are left out of per-area totals; an
area whose rows all lack a price or a quantity totals 0.00. Refunds (negative quantities)
reduce totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import AMOUNT, as_text, line_amount, round_half_even
from quarry.operators.aggregate import group_sum_product, merge_totals, sum_product
from quarry.operators.combine import replicate
from quarry.operators.pairs import shared_baskets
from quarry.operators.ranking import top_k_per_group


def line_amounts(orders: DataFrame) -> DataFrame:
    """Every line's amount, price times quantity, exact; null when either is missing."""
    return orders.select("id", "item_id", "area_id",
                         line_amount("price", "quantity").alias("amount"))


def rounded_amounts(orders: DataFrame) -> DataFrame:
    """Floating-point line amounts rounded to two places, half to even.

    Prices have whole cents, so this is the double nearest the exact decimal product.
    """
    priced = orders.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    amount = F.col("price").cast("double") * F.col("quantity")
    return priced.select("id", "item_id", round_half_even(amount, 2).alias("amount"))


def order_projection(orders: DataFrame) -> DataFrame:
    """Order id and area of every line, under report names."""
    return orders.select(F.col("id").alias("order_id"), F.col("area_id"))


def area_labels(orders: DataFrame) -> DataFrame:
    """Each area id once, as text (for joining to keys stored as strings)."""
    areas = orders.where(F.col("area_id").isNotNull()).select("area_id").distinct()
    return areas.select(as_text("area_id").alias("area"))


def area_totals_unrounded(orders: DataFrame) -> DataFrame:
    """Total of price times quantity per area, unrounded."""
    return group_sum_product(orders, "area_id", "price", "quantity", "total_amount")


def daily_area_totals(orders: DataFrame) -> DataFrame:
    """Partial totals per (batch day, area): line count and unrounded amount."""
    return (orders.where(F.col("area_id").isNotNull())
            .groupBy("batch_date", "area_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_product("price", "quantity").alias("total_amount")))


def merged_area_totals(partials: DataFrame) -> DataFrame:
    """Final area totals from partial totals of any split (per batch, per day, per task)."""
    return merge_totals(partials.select("area_id", "total_amount"), "area_id", "total_amount")


def area_totals(orders: DataFrame, times: int = 1, materialize_copies: bool = False,
                key: str = "area_id", price: str = "price",
                quantity: str = "quantity") -> DataFrame:
    """Totals of ``price * quantity`` per ``key`` of the orders enlarged ``times`` times,
    rounded once (half to even, two places), ordered by key.

    Enlarging by n copies multiplies every sum by n exactly (decimal arithmetic), so by
    default the copies are folded into the total. ``materialize_copies`` makes the n copies
    for real (``operators.replicate``) and totals them, as a load test of the same result.
    """
    n = max(int(times), 1)
    source = replicate(orders, n) if materialize_copies else orders
    totals = group_sum_product(source, key, price, quantity, "total_amount")
    scale = 1 if materialize_copies else n
    scaled = (F.col("total_amount") * F.lit(scale).cast("decimal(20,0)")).cast(AMOUNT)
    return (totals.select(key, round_half_even(scaled, 2).cast(AMOUNT).alias("total_amount"))
            .orderBy(key))


def top_items_per_area(orders: DataFrame, k: int = 3) -> DataFrame:
    """Each area's ``k`` items with the highest sales amount (ties: lower item id first)."""
    priced = orders.where(F.col("area_id").isNotNull() & F.col("price").isNotNull()
                          & F.col("quantity").isNotNull())
    per_item = (priced.groupBy("area_id", "item_id")
                .agg(F.sum(line_amount("price", "quantity")).cast(AMOUNT).alias("item_amount")))
    return top_k_per_group(per_item, "area_id",
                           [F.desc("item_amount"), F.asc("item_id")], k, rank_alias="item_rank")


def area_shares(orders: DataFrame) -> DataFrame:
    """Each area's total and its share of the grand total (null if the grand total is 0).

    The grand total is an aggregate of its own, so no task gathers the areas.
    """
    totals = area_totals_unrounded(orders)
    grand = totals.agg(F.sum("total_amount")).scalar()
    share = F.try_divide(F.col("total_amount").cast("double"), grand.cast("double"))
    return totals.select("area_id", "total_amount",
                         F.when(grand != 0, share).alias("share"))


def order_amounts(orders: DataFrame) -> DataFrame:
    """Per order id: line count, amount, and the earliest order time."""
    return (orders.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_product("price", "quantity").alias("order_amount"),
                 F.min("ordered_at").alias("first_ordered_at")))


def bought_together(orders: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the ``k`` others that most orders hold beside it, ties by item id.

    An order holds an item if it has a line of it that is no refund (quantity above 0 or unknown).
    Repeated lines and quantities make no difference. ``item_orders`` are all orders that hold the
    item.
    """
    held = orders.where(F.col("quantity").isNull() | (F.col("quantity") > 0)).select("id", "item_id")
    pairs = shared_baskets(held, "id", "item_id")
    both_ways = F.explode(F.array(*[
        F.struct(F.col(one).alias("item_id"), F.col(two).alias("other_item_id"))
        for one, two in (("item", "other"), ("other", "item"))])).alias("pair")
    ranked = top_k_per_group(
        pairs.select(both_ways, F.col("together").alias("orders_together"))
        .select("pair.*", "orders_together"), "item_id",
        [F.desc("orders_together"), F.asc("other_item_id")], k, rank_alias="item_rank")
    totals = held.distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    return ranked.join(totals, "item_id").select(
        "item_id", "other_item_id", "orders_together", "item_orders",
        F.col("item_rank").cast("bigint").alias("item_rank"))



# Reference SQL (DuckDB dialect) stating the same results over the raw table
# ``order_lines``; the tests compare each report with its statement.

_AMOUNT = "(price * quantity)::DECIMAL(38,2)"

LINE_AMOUNTS_SQL = f"SELECT id, item_id, area_id, {_AMOUNT} AS amount FROM order_lines"

ROUNDED_AMOUNTS_SQL = """
SELECT id, item_id, (price * quantity)::DOUBLE AS amount
FROM order_lines WHERE price IS NOT NULL AND quantity IS NOT NULL"""

ORDER_PROJECTION_SQL = "SELECT id AS order_id, area_id FROM order_lines"

AREA_LABELS_SQL = """
SELECT DISTINCT area_id::VARCHAR AS area FROM order_lines WHERE area_id IS NOT NULL"""

AREA_TOTALS_UNROUNDED_SQL = f"""
SELECT area_id, coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount
FROM order_lines WHERE area_id IS NOT NULL GROUP BY area_id"""

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM order_lines"

REPLICATED_LINES_SQL = "SELECT o.* FROM order_lines o, range(3)"

DAILY_AREA_TOTALS_SQL = f"""
SELECT batch_date, area_id, count(*) AS n_lines,
       coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount
FROM order_lines WHERE area_id IS NOT NULL GROUP BY batch_date, area_id"""

AREA_TOTALS_SQL = f"""
SELECT area_id, round(coalesce(sum({_AMOUNT}), 0) * 2000, 2)::DECIMAL(38,2) AS total_amount
FROM order_lines WHERE area_id IS NOT NULL GROUP BY area_id ORDER BY area_id"""

TOP_ITEMS_PER_AREA_SQL = f"""
WITH items AS (
  SELECT area_id, item_id, sum({_AMOUNT})::DECIMAL(38,2) AS item_amount
  FROM order_lines
  WHERE area_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  GROUP BY area_id, item_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY item_amount DESC, item_id)
            AS item_rank FROM items)
SELECT area_id, item_id, item_amount, item_rank FROM ranked WHERE item_rank <= 3"""

AREA_SHARES_SQL = f"""
WITH totals AS (
  SELECT area_id, coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount
  FROM order_lines WHERE area_id IS NOT NULL GROUP BY area_id)
SELECT area_id, total_amount,
       CASE WHEN sum(total_amount) OVER () = 0 THEN NULL
            ELSE total_amount::DOUBLE / (sum(total_amount) OVER ())::DOUBLE END AS share
FROM totals"""

ORDER_AMOUNTS_SQL = f"""
SELECT id, count(*) AS n_lines, coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS order_amount,
       min(ordered_at) AS first_ordered_at
FROM order_lines GROUP BY id"""

AREA_LINE_TOTALS_SQL = f"""
SELECT area_id, count(*) AS n_lines,
       coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount
FROM order_lines WHERE area_id IS NOT NULL GROUP BY area_id"""

AREA_LINE_TOTALS_WITH_LAST_BATCH_SQL = f"""
SELECT area_id, count(*) AS n_lines,
       coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount,
       max(batch_date) AS last_batch_date
FROM order_lines WHERE area_id IS NOT NULL GROUP BY area_id"""

ORDER_DAY_TOTALS_SQL = f"""
SELECT CAST(timezone('UTC', ordered_at) AS DATE) AS order_day, area_id, count(*) AS n_lines,
       coalesce(sum({_AMOUNT}), 0)::DECIMAL(38,2) AS total_amount
FROM order_lines WHERE area_id IS NOT NULL GROUP BY 1, 2"""


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT id, item_id FROM order_lines WHERE quantity > 0 OR quantity IS NULL),
totals AS (SELECT item_id, count(*) AS item_orders FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.id = b.id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT item_id, other_item_id, orders_together, item_orders,
       row_number() OVER (PARTITION BY item_id ORDER BY orders_together DESC, other_item_id)
         AS item_rank
FROM pairs JOIN totals USING (item_id) QUALIFY item_rank <= 5"""
