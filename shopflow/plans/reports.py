"""Jobs over the landed events (``shop_events``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  All of
them read the cleaned events, since cleaning precedes storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import (
    baskets, behaviour, cleaning, crawlers, graphs, metrics, models, prices, repair, sessions, sketches, steps, trends,
)
from shopflow.runtime import new_work_dir, stored_path
from shopflow.sources.sinks import write_and_read
from shopflow.sources.stored import StoredTable
from shopflow.sources.tables import read_shop_events


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_events(read_shop_events(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary(cleaned(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that pass the cleaning rule."""
    return cleaned(spark, tables_dir)


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the cleaning rule removes, with reasons, written to a quarantine table."""
    rejected = cleaning.rejected_events(read_shop_events(spark, tables_dir))
    return write_and_read(rejected, new_work_dir(spark, "quarantine-events"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the session summary and replace the folder's stored summary table with it."""
    return StoredTable(spark, stored_path(spark, tables_dir, "user-session-summary")).replace(summary(spark, tables_dir))


def session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_bounds(cleaned(spark, tables_dir))


def session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_totals(cleaned(spark, tables_dir))


def event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.event_order(cleaned(spark, tables_dir))


def latest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.latest_sessions(summary(spark, tables_dir))


def sessions_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessions_newest_first(summary(spark, tables_dir))


def shared_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.shared_sessions(cleaned(spark, tables_dir))


def gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.gap_sessions(cleaned(spark, tables_dir))


def event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_kpis(cleaned(spark, tables_dir))


def session_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.session_kpis(summary(spark, tables_dir))


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_brands(cleaned(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_products(cleaned(spark, tables_dir))


def top_three_purchased_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample question "the three most purchased brands"."""
    return metrics.top_brands(cleaned(spark, tables_dir), metrics.PURCHASE, 3)


def top_five_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample question "the five most viewed products"."""
    return metrics.top_products(cleaned(spark, tables_dir), metrics.VIEW, 5)


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duration_distribution(summary(spark, tables_dir))


def session_duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.session_duration_buckets(summary(spark, tables_dir))


def purchases_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.purchases_by_brand(cleaned(spark, tables_dir))


def purchases_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.purchases_by_product(cleaned(spark, tables_dir))


def title_case_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.title_case_brands(cleaned(spark, tables_dir))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard figures from one state of the events and their summary."""
    events = cleaned(spark, tables_dir)
    return metrics.dashboard_figures(events, sessions.session_summary(events))


def event_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.event_counts_by_type(cleaned(spark, tables_dir))


def daily_event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.daily_event_kpis(cleaned(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.hourly_traffic_profile(cleaned(spark, tables_dir))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.session_funnel(cleaned(spark, tables_dir))


def brand_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.brand_funnel_by_day(cleaned(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(cleaned(spark, tables_dir))


def repaired_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.repaired_events(read_shop_events(spark, tables_dir))


def brand_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.brand_spelling_map(cleaned(spark, tables_dir))


def crawler_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawlers.crawler_users(cleaned(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the price table and replace the folder's stored one with it."""
    table = StoredTable(spark, stored_path(spark, tables_dir, "price-history"))
    return table.replace(prices.price_history(cleaned(spark, tables_dir)))


def session_price_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_bands_before_purchase(cleaned(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cohort_retention(cleaned(spark, tables_dir))


def traffic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.traffic_baseline(cleaned(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.cart_abandonment(cleaned(spark, tables_dir))


def bounce_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.bounce_sessions(cleaned(spark, tables_dir))


def session_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.session_size_histogram(cleaned(spark, tables_dir))


def brand_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.brand_conversion(cleaned(spark, tables_dir))


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.product_conversion(cleaned(spark, tables_dir))


def category_purchases_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.category_purchases_rollup(cleaned(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.top_products_per_category(cleaned(spark, tables_dir))


def daily_top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.daily_top_brands(cleaned(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.user_activity(cleaned(spark, tables_dir))


def repeat_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.repeat_purchasers(cleaned(spark, tables_dir))


def brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.brand_revenue(cleaned(spark, tables_dir))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.category_price_stats(cleaned(spark, tables_dir))


def time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.time_to_purchase(cleaned(spark, tables_dir))


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.event_transitions(cleaned(spark, tables_dir))


def daily_session_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.daily_session_kpis(summary(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_users(cleaned(spark, tables_dir))


def approx_brand_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_brand_reach(cleaned(spark, tables_dir))


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.duration_percentiles(summary(spark, tables_dir))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_duration_percentiles(summary(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_products(cleaned(spark, tables_dir))


def sample_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sample_sessions(cleaned(spark, tables_dir))


def product_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.product_pagerank(cleaned(spark, tables_dir))


def co_view_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.co_view_components(cleaned(spark, tables_dir))


def event_type_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.event_type_steady_state(cleaned(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.purchase_propensity(cleaned(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_recommendations(cleaned(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.user_segments(cleaned(spark, tables_dir))
