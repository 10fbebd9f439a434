"""Rating reports over the ``tourism_ratings`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.combine import inner_join as join_by_key
from quarry.plans import clean_ratings
from quarry.plans import ratings as plan
from quarry.sources.tables import read_table_files


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_files(spark, tables_dir, "tourism_ratings")


def top_categories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's mean rating beside its three best categories (one-scan plan)."""
    return plan.top_categories(_ratings(spark, tables_dir), k=3)


def top_categories_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report as one SQL statement; a null category ranks like any other."""
    return plan.top_categories_sql(spark, _ratings(spark, tables_dir), k=3)


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating of every category, lowest first."""
    return plan.category_ranking(_ratings(spark, tables_dir))


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per country."""
    return plan.country_means(_ratings(spark, tables_dir))


def group_mean_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per (country, category)."""
    return plan.pair_means(_ratings(spark, tables_dir))


def row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair means numbered within each country, best first."""
    return plan.numbered_pairs(_ratings(spark, tables_dir))


def rank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered pairs with number at most three."""
    return plan.top_numbered_pairs(_ratings(spark, tables_dir), k=3)


def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's three best categories."""
    return plan.top_pairs(_ratings(spark, tables_dir), k=3)


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country means joined to pair means by country. ``plans.ratings.joined_means`` gives the same
    from one scan; a join also takes means that come from elsewhere."""
    ratings = _ratings(spark, tables_dir)
    return join_by_key(plan.country_means(ratings), plan.pair_means(ratings), ["country"])


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair means sorted by country, then best mean first."""
    return plan.sorted_pair_means(_ratings(spark, tables_dir))


def union_all_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country means stacked on pair means."""
    return plan.stacked_means(_ratings(spark, tables_dir))


def country_rating_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating per country."""
    return plan.country_rating_median(_ratings(spark, tables_dir))


def country_distinct_sites_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct rated sites per country."""
    return plan.country_distinct_sites(_ratings(spark, tables_dir))


def country_rating_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings count and mean per country and day."""
    return plan.country_daily_trend(_ratings(spark, tables_dir))


def ratings_curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings without repeats, with one spelling per country and category."""
    return clean_ratings.clean(_ratings(spark, tables_dir))
