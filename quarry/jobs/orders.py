"""Order-line reports over the ``order_lines`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.aggregate import row_count as count_rows
from quarry.operators.combine import replicate
from quarry.plans import orders as plan
from quarry.sources.tables import read_table_files

# The enlargement factor of the area-totals job, and the copy count used to exercise
# row replication on its own.
AREA_TOTALS_TIMES = 2000
REPLICATE_TIMES = 3


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_files(spark, tables_dir, "order_lines")


def area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area totals of the order lines enlarged 2000 times, rounded once, by area."""
    return plan.area_totals(_orders(spark, tables_dir), times=AREA_TOTALS_TIMES)


def group_sum_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded price-times-quantity total per area."""
    return plan.area_totals_unrounded(_orders(spark, tables_dir))


def merge_partial_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch-day partial totals merged into final area totals."""
    return plan.merged_area_totals(plan.daily_area_totals(_orders(spark, tables_dir)))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount of every order line."""
    return plan.line_amounts(_orders(spark, tables_dir))


def round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floating-point line amounts rounded half to even."""
    return plan.rounded_amounts(_orders(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of order lines."""
    return count_rows(_orders(spark, tables_dir))


def replicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order lines repeated three times."""
    return replicate(_orders(spark, tables_dir), REPLICATE_TIMES)


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id and area of every line."""
    return plan.order_projection(_orders(spark, tables_dir))


def cast_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area id as text."""
    return plan.area_labels(_orders(spark, tables_dir))


def daily_area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial totals per batch day and area."""
    return plan.daily_area_totals(_orders(spark, tables_dir))


def top_items_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling items of each area."""
    return plan.top_items_per_area(_orders(spark, tables_dir), k=3)


def area_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's total and share of the grand total."""
    return plan.area_shares(_orders(spark, tables_dir))


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, amount and first order time per order id."""
    return plan.order_amounts(_orders(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item, the five others most often bought in the same order."""
    return plan.bought_together(_orders(spark, tables_dir), k=5)
