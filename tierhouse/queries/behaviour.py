"""Reports and models on visitor behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import estimates, pages, products, sessions, users
from tierhouse.analytics.sessions import EVENT_ORDER
from tierhouse.functions import utc
from tierhouse.learning.purchase_model import predict_purchases
from tierhouse.learning.recommendations import recommend
from tierhouse.queries.inputs import LAST_CLOSE_DATE
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources.schemas import AUDIENCE_SKETCHES
from tierhouse.sources.warehouse import Warehouse

_SESSION_EVENT_COLUMNS = ("session_id", *EVENT_ORDER, "event_name")
_PRODUCT_EVENT_COLUMNS = ("user_id", *EVENT_ORDER, "event_name", "product_id")


def funnel_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily funnel to one column per stage and add conversion rates."""
    return sessions.daily_conversion(load_tiers(spark, data_dir).funnel())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: time span, user, entry and exit page, purchases and revenue."""
    return sessions.summary(load_tiers(spark, data_dir).events())


def session_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach the four funnel stages in order."""
    tables = load_tiers(spark, data_dir)
    return sessions.ordered_funnel(
        tables.for_rereading(tables.unparsed_events(), *_SESSION_EVENT_COLUMNS)
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products added to the cart but not purchased later in the same session."""
    return sessions.abandoned_carts(load_tiers(spark, data_dir).events())


def latest_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest events for each user."""
    return users.latest_events(load_tiers(spark, data_dir).events())


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new users and of daily, weekly and monthly active users."""
    return users.active_users(load_tiers(spark, data_dir).unparsed_events())


def user_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return users.weekly_retention(load_tiers(spark, data_dir).unparsed_events())


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    return users.sessionize_visits(load_tiers(spark, data_dir).unparsed_events())


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that are linked through shared sessions."""
    return users.resolve_identities(load_tiers(spark, data_dir).unparsed_events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page transitions and exits."""
    tables = load_tiers(spark, data_dir)
    events_df = tables.for_rereading(
        tables.events(), "session_id", *EVENT_ORDER, "page_path"
    )
    return pages.transitions(events_df)


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ten transitions."""
    tables = load_tiers(spark, data_dir)
    events_df = tables.for_rereading(
        tables.events(), *_SESSION_EVENT_COLUMNS, "page_path"
    )
    return pages.purchase_probability(events_df)


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per day."""
    return products.best_sellers_daily(load_tiers(spark, data_dir).events())


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the buyer's last prior view of the product, with the elapsed time."""
    tables = load_tiers(spark, data_dir)
    return products.last_view_before_purchase(
        tables.for_rereading(tables.events(), *_PRODUCT_EVENT_COLUMNS)
    )


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often viewed in the same session."""
    return products.viewed_together(load_tiers(spark, data_dir).events())


def approx_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily funnel with approximate session and user counts."""
    events_df = load_tiers(spark, data_dir).unparsed_events()
    return estimates.funnel_daily(estimates.audience_sketches(events_df))


def approx_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate users and sessions per period from the sketches alone."""
    sketch_table = Warehouse.temporary(spark)[AUDIENCE_SKETCHES]
    sketch_table.replace(
        estimates.audience_sketches(load_tiers(spark, data_dir).unparsed_events())
    )
    return estimates.audience_by_period(sketch_table.read())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a large share of all views (heavy hitters), with approximate counts."""
    return estimates.frequent_products(load_tiers(spark, data_dir).events())


def session_purchase_model(
    spark: SparkSession, data_dir: str, cut_off: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Predict purchase probability for recent sessions, training on those before ``cut_off``."""
    return predict_purchases(
        load_tiers(spark, data_dir).unparsed_events(), utc.midnight(cut_off)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Recommend ten new products to each user, training on interactions before ``cut_off``."""
    return recommend(load_tiers(spark, data_dir).events(), utc.midnight(cut_off))
