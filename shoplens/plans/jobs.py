"""Standard reports over a store data folder.

Every function here takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` and returns the lazy result DataFrame of one analysis with
the store's standard parameters (cutoff, windows, thresholds). The analyses
themselves live in :mod:`shoplens.operators` and take DataFrames, so they can
be reused with other parameters or other stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_key
from shoplens.operators import (
    approx, attribution, audit, baskets, behavior, customers, models, orders, outreach, planning,
    promotion, retention, sales,
)
from shoplens.plans import feeds, maintain, refresh
from shoplens.plans.store import Store
from shoplens.session import scratch_path
from shoplens.sources.tables import read_current, replace_table, store_stream_path
from shoplens.sources.clean import DATA_START

# Standard report parameters: orders on or after AS_OF are ignored, and monthly
# reports cover the trusted data span.
AS_OF = dt.date(2025, 1, 1)
FIRST_MONTH = DATA_START
LAST_MONTH = dt.date(2024, 12, 1)


# Ingest -------------------------------------------------------------------

def ingest_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated clickstream events with parsed attributes and event date."""
    root = scratch_path(spark, "ingest_web_events")
    maintain.load_web_events(spark, data_dir, f"{root}/table", f"{root}/quarantine")
    return Store(spark, data_dir, clean_events_table=f"{root}/table").valid_events()


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose money fields add up, with normalised status and coupon code."""
    root = scratch_path(spark, "ingest_orders")
    maintain.load_orders(spark, data_dir, f"{root}/table", f"{root}/quarantine")
    return read_current(spark, f"{root}/table", Store(spark, data_dir).clean_orders()[0].schema).drop("order_month")


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines with order date, customer, brand, category, gross and net."""
    root = scratch_path(spark, "ingest_order_lines")
    maintain.load_order_lines(spark, data_dir, f"{root}/table", f"{root}/quarantine")
    return read_current(spark, f"{root}/table", Store(spark, data_dir).clean_lines()[0].schema).drop("order_month")


def store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all cleaned tables and report bases in one run; where every raw row went."""
    return refresh.refresh_store(spark, data_dir, scratch_path(spark, "store_refresh"))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the store's tables; rows removed and cleared in each."""
    return refresh.erase_closed_accounts(spark, data_dir, scratch_path(spark, "erasure"))


# Retention ----------------------------------------------------------------

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and how many members ordered at each month of age."""
    return retention.cohort_retention(Store(spark, data_dir).orders, AS_OF)


def acquisition_channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention split by the channel that acquired the customer."""
    store = Store(spark, data_dir)
    channels = store.raw("shoppers").select(
        "customer_id", norm_key("acquisition_channel").alias("acquisition_channel"))
    orders = store.orders.join(channels, "customer_id", "left")
    return retention.cohort_retention(orders, AS_OF, by=["acquisition_channel"])


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per original cohort member at each month of age."""
    return retention.cohort_value(Store(spark, data_dir).orders, AS_OF)


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new customers back for a second purchase day within 90 days."""
    return retention.repeat_rate(Store(spark, data_dir).orders, AS_OF, 90)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between consecutive purchase days."""
    return retention.purchase_intervals(Store(spark, data_dir).orders, AS_OF)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money scores in five bins and a retention segment."""
    return retention.rfm_segments(Store(spark, data_dir).orders, AS_OF, 5)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between RFM segments from 2024-07-01 to 2025-01-01."""
    return retention.segment_migration(Store(spark, data_dir).orders, dt.date(2024, 7, 1), AS_OF, 5)


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new, retained, resurrected and churned customers."""
    return retention.customer_lifecycle(Store(spark, data_dir).orders, AS_OF,
                                        FIRST_MONTH, LAST_MONTH)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve of customers not yet back for a second purchase day."""
    return retention.repurchase_curve(Store(spark, data_dir).orders, AS_OF)


def winback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular customers away for more than twice their median purchase gap."""
    return retention.winback_candidates(Store(spark, data_dir).orders, AS_OF, 2.0, 3)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of first-time buyers, returning customers and guests."""
    return retention.new_vs_returning_revenue(Store(spark, data_dir).orders, AS_OF,
                                              FIRST_MONTH, LAST_MONTH)


# Sales and stagnation ---------------------------------------------------------

def _kpis(store: Store) -> DataFrame:
    return sales.sales_kpis(store.orders, FIRST_MONTH, LAST_MONTH)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, buyers, average order value and per-buyer figures."""
    return _kpis(Store(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month and year-on-year growth with a three-month trailing mean."""
    return sales.sales_growth(_kpis(Store(spark, data_dir)))


def stagnation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three months in which trailing-year revenue grew at most 1%."""
    return sales.stagnation_periods(_kpis(Store(spark, data_dir)), 12, 0.01, 3)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue change split into buyer, frequency and order-value effects."""
    return sales.revenue_drivers(Store(spark, data_dir).orders, FIRST_MONTH, LAST_MONTH)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue change explained by new, returning, growing, shrinking and lost customers."""
    return sales.revenue_bridge(Store(spark, data_dir).orders, AS_OF,
                                dt.date(2022, 2, 1), LAST_MONTH)


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, units and orders by category and brand with subtotals."""
    return sales.sales_breakdown(Store(spark, data_dir).valid_lines())


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change from 2023 to 2024 split into volume, mix, price, new and lost items."""
    return sales.price_volume_mix(
        Store(spark, data_dir).valid_lines(),
        (dt.date(2023, 1, 1), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2025, 1, 1)),
        "category")


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed A, B or C by cumulative share of net revenue."""
    return sales.abc_classes(Store(spark, data_dir).valid_lines(), "product_id", (0.8, 0.95))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index per calendar month, to tell a seasonal dip from a stall."""
    return sales.seasonality(_kpis(Store(spark, data_dir)))


def category_stagnation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stagnation runs of each category's monthly line net, to trace a site-wide stall."""
    net = sales.monthly_net_by(Store(spark, data_dir).valid_lines(), ["category"], FIRST_MONTH,
                               LAST_MONTH)
    return sales.stagnation_periods(net, 12, 0.01, 3, by=["category"])


def growth_turning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which growth bent, for the shop and each category, with growth before and after."""
    store = Store(spark, data_dir)
    net = sales.monthly_net_by(store.valid_lines(), ["category"], FIRST_MONTH, LAST_MONTH)
    return sales.growth_turning_point(net, sales.seasonality(_kpis(store)))


def stagnation_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer, frequency and order-value effects and the worst category for each stall."""
    store = Store(spark, data_dir)
    runs = sales.stagnation_periods(_kpis(store), 12, 0.01, 3)
    return sales.stagnation_diagnosis(runs, store.orders, store.valid_lines(), 12)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue departs more than three standard deviations from the last four weeks."""
    return sales.revenue_anomalies(Store(spark, data_dir).orders, DATA_START,
                                   dt.date(2024, 12, 31), 28, 3.0)


def brand_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands ranked by their change in net sales from 2023 to 2024."""
    return sales.brand_growth_ranking(Store(spark, data_dir).valid_lines(), 2023, 2024)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders contain each number of units."""
    return sales.basket_size_distribution(Store(spark, data_dir).valid_lines())


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales, refunds by order month, and net after refunds."""
    store = Store(spark, data_dir)
    return sales.net_sales_after_returns(store.valid_lines(), store.raw("return_requests"),
                                         store.orders, FIRST_MONTH, LAST_MONTH)


# Behaviour -------------------------------------------------------------------

def _sessions(store: Store) -> DataFrame:
    return behavior.sessionize(store.valid_events(), 1800)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its visitor's visit number (30-minute inactivity gap)."""
    return _sessions(Store(spark, data_dir)).select(
        "event_id", "visitor_id", "event_time", "event_type", "session_no")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: start, end, length, events, entry, exit, bounce and conversion."""
    return behavior.session_summary(_sessions(Store(spark, data_dir)))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors per day with stickiness."""
    return behavior.active_users(Store(spark, data_dir).valid_events(), DATA_START,
                                 dt.date(2024, 12, 31))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and visitors by weekday and hour of day."""
    return behavior.activity_heatmap(Store(spark, data_dir).valid_events())


FUNNEL_STEPS = ("product_view", "add_to_cart", "begin_checkout", "purchase")


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product view to add to cart, checkout and purchase within 24 hours of entry."""
    return behavior.funnel(Store(spark, data_dir).valid_events(), FUNNEL_STEPS, 24 * 3600)


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each event type follows another within a visit."""
    return behavior.transitions(_sessions(Store(spark, data_dir)))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most common opening paths (first three event types) of visits."""
    return behavior.top_paths(_sessions(Store(spark, data_dir)), 3, 20)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visits with an add to cart that end without a later purchase, by device."""
    return behavior.cart_abandonment(_sessions(Store(spark, data_dir)))


def bot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler visitors by declared user agent, with their share of events."""
    return behavior.bot_visitors(Store(spark, data_dir).valid_events(), "bot")


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product views, viewers, add-to-carts, units sold and view-to-cart rate."""
    store = Store(spark, data_dir)
    return behavior.product_conversion(store.valid_events(), store.valid_lines())


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most searched normalised terms."""
    return behavior.top_search_terms(Store(spark, data_dir).valid_events(), 50)


def device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit conversion, bounce and median duration by device."""
    return behavior.device_conversion(session_summary(spark, data_dir))


def source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, conversion and bounce by the marketing source that started the visit."""
    return behavior.source_conversion(session_summary(spark, data_dir))


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase event with the visitor's latest touch within 24 hours before it."""
    return attribution.attribute_conversions(Store(spark, data_dir).valid_events(), 86400)


def last_touch_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web and app order revenue credited to the source of the last touch within 24 hours."""
    store = Store(spark, data_dir)
    return attribution.last_touch_channel_revenue(store.valid_events(), store.orders, 86400)


def linear_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked order revenue shared equally among touches in the seven days before purchase."""
    store = Store(spark, data_dir)
    return attribution.linear_touch_attribution(store.valid_events(), store.orders, 7)


# Promotions ------------------------------------------------------------------

def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and accepted returns by depth of discount."""
    store = Store(spark, data_dir)
    return promotion.discount_bands(store.valid_lines(), store.raw("return_requests"))


def detect_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand campaigns inferred from runs of weeks with deep gross-weighted discounts."""
    return promotion.detect_promotions(Store(spark, data_dir).valid_lines(), AS_OF, 0.15, 2)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental revenue and lift of finished brand campaigns against control brands."""
    store = Store(spark, data_dir)
    return promotion.promotion_lift(store.valid_lines(), store.raw("promotions"), AS_OF,
                                    DATA_START)


def promotion_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each brand campaign's lift stands out from what unpromoted brands showed by chance."""
    store = Store(spark, data_dir)
    return promotion.promotion_significance(store.valid_lines(), store.raw("promotions"), AS_OF, DATA_START)


def promotion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which past brand campaigns to run again within a third of what all of them cost."""
    return planning.promotion_plan(promotion_lift(spark, data_dir), campaign_results(spark, data_dir))


def campaign_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted brand's net after each campaign against expectation: pulled-forward sales."""
    store = Store(spark, data_dir)
    return promotion.campaign_pull_forward(store.valid_lines(), store.raw("promotions"), AS_OF,
                                           DATA_START)

def promo_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competing brands' sales in the promoted categories, during versus before a campaign."""
    store = Store(spark, data_dir)
    return promotion.promo_halo(store.valid_lines(), store.raw("promotions"),
                                store.raw("products"), AS_OF, DATA_START)


def campaign_customer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers first won by each campaign come back within 90 days, next to others of the same days."""
    store = Store(spark, data_dir)
    return promotion.campaign_customer_quality(store.raw("promotions"), store.orders, store.valid_lines(), AS_OF)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand slope of log monthly units on log net unit price."""
    return promotion.price_elasticity(Store(spark, data_dir).valid_lines(), ("brand",), 3)


def discount_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers labelled full-price, mixed or deal seeker by discounted share of spend."""
    return promotion.discount_dependence(Store(spark, data_dir).valid_lines(), 0.05, (0.25, 0.75))


DISCOUNT_CANDIDATES = tuple(round(i * 0.05, 2) for i in range(11))


def best_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand the discount with the highest modelled profit given its elasticity."""
    return promotion.best_discount(price_elasticity(spark, data_dir), DISCOUNT_CANDIDATES, 0.4)


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, revenue and discount per coupon code."""
    store = Store(spark, data_dir)
    return promotion.coupon_performance(store.orders, store.raw("promotions"))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each calendar campaign sold: lines, units, money, orders and buyers."""
    store = Store(spark, data_dir)
    return promotion.campaign_results(store.valid_lines(), store.raw("promotions"))


# Orders, fulfilment and returns --------------------------------------------------

STATUS_MOMENT = dt.datetime(2024, 7, 1)


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order with the time of each milestone."""
    store, root = Store(spark, data_dir), scratch_path(spark, "order_status")
    feeds.merge_status_feed(store.orders, store.raw("order_updates"), root)
    return feeds.read_order_status(store.orders, store.raw("order_updates"), root)


def order_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's status as it stood at 2024-07-01 00:00."""
    store = Store(spark, data_dir)
    return orders.order_status_as_of(store.orders, store.raw("order_updates"), STATUS_MOMENT)


def fulfillment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median hours to ship and in transit, and 90th percentile to delivery."""
    store = Store(spark, data_dir)
    status = orders.merge_order_updates(store.orders, store.raw("order_updates"))[0]
    return orders.fulfillment_times(store.orders, status, FIRST_MONTH, LAST_MONTH)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders cancelled by order month and payment method."""
    store = Store(spark, data_dir)
    return orders.cancellation_rates(store.orders, store.raw("order_updates"))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate, refunds and top return reason per product category."""
    store = Store(spark, data_dir)
    return orders.return_rates(store.valid_lines(), store.raw("return_requests"),
                               store.raw("products"))


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked purchase events against recorded web and app orders per month."""
    store = Store(spark, data_dir)
    return orders.purchase_reconciliation(store.valid_events(), store.orders, FIRST_MONTH,
                                          LAST_MONTH)


# Customers --------------------------------------------------------------------

def _profile_feed(store: Store):
    return customers.split_profile_updates(store.raw("shoppers"), store.raw("shopper_updates"))


def _merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    store, root = Store(spark, data_dir), scratch_path(spark, "shoppers")
    shoppers, updates = store.raw("shoppers"), store.raw("shopper_updates")
    feeds.merge_profile_feed(shoppers, updates, root)
    return feeds.read_profile_versions(shoppers, updates, root)


def shopper_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of e-mail, city, loyalty tier and marketing opt-in per customer."""
    return _merged_profiles(spark, data_dir).select(*customers.HISTORY_COLUMNS)


def shopper_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile of every open account."""
    return customers.open_profiles(_merged_profiles(spark, data_dir))


def shopper_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing an e-mail address and the primary account of each person."""
    return customers.shopper_dedup(Store(spark, data_dir).raw("shoppers"))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor cookies and customer accounts linked into persons."""
    store = Store(spark, data_dir)
    return customers.identity_stitching(store.valid_events(), store.orders)


def first_purchase_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and days from the first visit to the first order, by the source that opened the journey."""
    store = Store(spark, data_dir)
    return customers.first_purchase_journey(store.valid_events(), store.orders, behavior.session_summary(_sessions(store)))


def customer_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer profile: orders, revenue, returns, refunds, web activity, top brand."""
    table = scratch_path(spark, "customer_profiles")
    maintain.write_customer_profiles(spark, data_dir, table)
    return read_current(spark, table)


def sales_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and buyers by the loyalty tier held at the moment of ordering."""
    store = Store(spark, data_dir)
    good, _ = _profile_feed(store)
    history = customers.shopper_history(store.raw("shoppers"), good)
    return customers.sales_by_loyalty_tier(store.orders, history)


def winback_export_rows(store: Store, as_of=AS_OF) -> DataFrame:
    """Win-back candidates whose open account is opted in and has an e-mail."""
    good, _ = _profile_feed(store)
    current = customers.shopper_current(store.raw("shoppers"), good)
    cands = retention.winback_candidates(store.orders, as_of, 2.0, 3)
    return (cands.join(current, "customer_id")
            .where(F.col("marketing_opt_in") & F.col("email").isNotNull())
            .select("customer_id", "email_key", "loyalty_tier", "recency_days",
                    "median_gap_days", "revenue"))


def export_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contactable win-back list written as CSV per loyalty tier and read back."""
    out = scratch_path(spark, "winback_export")
    maintain.export_winback(spark, data_dir, out, AS_OF)
    return maintain.read_winback_export(spark, out)


def _left_in_carts(store: Store) -> DataFrame:
    profiles = customers.shopper_current(store.raw("shoppers"), _profile_feed(store)[0])
    return outreach.left_in_carts(store.valid_events(), store.orders, store.valid_lines(), store.raw("products"), profiles, AS_OF)


def cart_recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that contactable customers left in their carts, written as files and read back."""
    out = scratch_path(spark, "cart_recovery")
    rows = _left_in_carts(Store(spark, data_dir))
    replace_table(rows, out)
    return read_current(spark, out, rows.schema)


def replenishment_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers due to buy a beauty product again in January 2025."""
    store = Store(spark, data_dir)
    return outreach.replenishment_due(store.valid_lines(), store.raw("products"), AS_OF, dt.date(2025, 2, 1))


def retention_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retention mail per person from the cart, replenishment and win-back lists, with a control group."""
    store, out = Store(spark, data_dir), scratch_path(spark, "retention_mailing")
    profiles = customers.shopper_current(store.raw("shoppers"), _profile_feed(store)[0])
    plan = outreach.plan_mailing(profiles, _left_in_carts(store), replenishment_due(spark, data_dir), winback_export_rows(store))
    maintain.export_mailing(plan, out)
    return read_current(spark, f"{out}/plan", plan.schema)


# Baskets ---------------------------------------------------------------------

def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand pairs bought together in at least five orders, with support, confidence and lift."""
    return baskets.basket_affinity(Store(spark, data_dir).valid_lines(), "brand", 5)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets of up to three bought together in at least 0.1% of orders."""
    return baskets.frequent_itemsets(Store(spark, data_dir).valid_lines(), 0.001)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of up to three product subcategories that customers buy on successive days."""
    store = Store(spark, data_dir)
    return baskets.purchase_sequences(store.valid_lines(), store.raw("products"))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs viewed in the same visit in at least twenty visits."""
    return baskets.co_viewed_products(
        behavior.sessionize(Store(spark, data_dir).valid_events(), 1800), 20)


# Approximate metrics -----------------------------------------------------------

def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and estimated distinct visitors per day."""
    return approx.approx_daily_visitors(Store(spark, data_dir).valid_events())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly approximate median, 90th and 99th percentile of order totals."""
    return approx.approx_order_value_quantiles(Store(spark, data_dir).orders, FIRST_MONTH,
                                               LAST_MONTH)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 1% of all product views."""
    return approx.heavy_hitter_products(Store(spark, data_dir).valid_events())


# Data quality -----------------------------------------------------------------

def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per raw table and check."""
    table = scratch_path(spark, "audit")
    maintain.append_audit(spark, data_dir, table)
    return spark.read.parquet(table).drop("run_at")


# Maintained tables ---------------------------------------------------------------

def daily_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by date, brand and category, built incrementally and read back."""
    table = scratch_path(spark, "daily_sales")
    maintain.build_daily_sales(spark, data_dir, table, batch_days=366)
    return maintain.read_daily_sales(spark, table)


def customer_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order metrics merged day by day into a resumable state table."""
    root = scratch_path(spark, "customer_metrics")
    last = Store(spark, data_dir).orders.agg(F.max(F.to_date("order_ts")).alias("d")).first()["d"]
    path = maintain.run_customer_metrics(spark, data_dir, root, last, batch_days=92)
    return spark.read.parquet(path).select(*maintain.METRIC_COLUMNS)


# Streams -----------------------------------------------------------------------

def stream_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events appended by a stream over the raw clickstream, read back."""
    from shoplens.streaming import common, events as stream_events
    root = scratch_path(spark, "stream_web_events")
    source = store_stream_path(data_dir, "web_events")
    stream_events.stream_web_events(spark, source, f"{root}/table", f"{root}/quarantine", root,
                                    bytes_per_trigger=common.BACKLOG_BYTES)
    return stream_events.read_stream_events(spark, f"{root}/table")


def stream_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status table maintained by streaming upserts of the status feed."""
    from shoplens.streaming import common, orders as stream_orders
    store = Store(spark, data_dir)
    root = scratch_path(spark, "stream_order_updates")
    stream_orders.stream_order_updates(spark, store.orders,
                                       store_stream_path(data_dir, "order_updates"), root,
                                       bytes_per_trigger=common.BACKLOG_BYTES)
    return stream_orders.order_status_from_stream(spark, store.orders, root)


def stream_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly orders, revenue and buyers maintained by a stateful stream."""
    from shoplens.streaming import common, orders as stream_orders
    root = scratch_path(spark, "stream_order_kpis")
    stream_orders.stream_order_kpis(spark, store_stream_path(data_dir, "shop_orders"), root,
                                    bytes_per_trigger=common.BACKLOG_BYTES)
    return stream_orders.hourly_kpis_from_stream(spark, root)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit summaries emitted by a sessionising stream that drops events over 48 hours late."""
    from shoplens.streaming import common, sessions as stream_sess
    root = scratch_path(spark, "stream_sessions")
    stream_sess.stream_sessions(spark, store_stream_path(data_dir, "web_events"), root,
                                bytes_per_trigger=common.BACKLOG_BYTES)
    return stream_sess.final_sessions(spark, root)


# Predictive models ----------------------------------------------------------------

MODEL_CUTOFF = dt.date(2024, 7, 1)


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of not ordering in the six months after 2024-07-01."""
    store = Store(spark, data_dir)
    return models.churn_propensity(store.orders, store.valid_events(),
                                   store.raw("return_requests"), MODEL_CUTOFF, 6)


def clv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's forecast revenue for the six months after 2024-07-01."""
    store = Store(spark, data_dir)
    return models.clv_forecast(store.orders, store.valid_events(), store.raw("return_requests"),
                               MODEL_CUTOFF, 6)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue forecast for July to December 2024 from the months before."""
    return models.sales_forecast(_kpis(Store(spark, data_dir)), MODEL_CUTOFF,
                                 dt.date(2024, 12, 1))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural customer clusters from recency, frequency, spend, discounts and returns."""
    store = Store(spark, data_dir)
    return models.customer_clusters(store.orders, store.valid_lines(),
                                    store.raw("return_requests"), AS_OF, 5)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per customer from purchases and product views."""
    store = Store(spark, data_dir)
    return models.product_recommendations(store.valid_lines(), store.valid_events(), 10)
