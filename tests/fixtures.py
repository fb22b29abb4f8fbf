"""Small hand-built store tables with known answers.

All rows are made up for the tests. They cover the boundary cases the real
exports rarely contain: a gap of exactly 30 minutes, tied event times, a
purchase one second past a 24-hour horizon, an empty month, two orders on one
day, censored customers and a planted promotion.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

EVENT_SCHEMA = ("event_id bigint, visitor_id bigint, customer_id bigint, event_time timestamp_ntz, "
                "event_type string, product_id bigint, order_id bigint, utm_source string, "
                "device string, attrs map<string,string>, received_at timestamp_ntz")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark):
    rows = [
        (1, 1, "2024-01-01 10:00:00", "product_view", None),
        (2, 1, "2024-01-01 10:30:00", "add_to_cart", "email"),
        (3, 1, "2024-01-01 11:00:01", "purchase", None),
        (4, 2, "2024-01-01 09:00:00", "add_to_cart", "vk"),
        (5, 2, "2024-01-01 09:05:00", "product_view", None),
        (6, 2, "2024-01-01 09:10:00", "purchase", None),
        (7, 3, "2024-01-01 12:00:00", "product_view", None),
        (8, 3, "2024-01-01 12:00:00", "add_to_cart", "google"),
        (9, 3, "2024-01-02 12:00:01", "purchase", None),
        (10, 4, "2024-01-02 08:00:00", "purchase", None),
    ]
    data = [(i, v, None, ts(t), e, None, 100 + i if e == "purchase" else None, u, "mobile",
             None, ts(t)) for i, v, t, e, u in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_ts timestamp_ntz, total_amount decimal(14,2)"


def orders(spark):
    rows = [(1, 1, "2024-01-05", "100.00"), (2, 1, "2024-02-10", "50.00"),
            (3, 1, "2024-04-01", "70.00"), (4, 2, "2024-01-31", "200.00"),
            (5, 2, "2024-02-01", "20.00"), (6, 3, "2024-02-15", "80.00"),
            (7, 3, "2024-02-15", "40.00"), (8, 4, "2024-01-20", "60.00")]
    return spark.createDataFrame(
        [(o, c, ts(d + " 12:00:00"), Decimal(a)) for o, c, d, a in rows], ORDER_SCHEMA)


LINE_SCHEMA = ("order_id bigint, line_no int, order_date date, customer_id bigint, "
               "product_id bigint, brand string, category string, quantity int, "
               "unit_price decimal(12,2), discount_rate decimal(5,4), promo_id bigint, "
               "gross decimal(23,2), net decimal(30,6)")


def lines(spark):
    rows = [(1, "2024-01-01", "a", 10, "100.00", "0.00"), (2, "2024-01-09", "a", 20, "200.00", "0.20"),
            (3, "2024-01-03", "b", 10, "100.00", "0.00"), (4, "2024-01-10", "b", 11, "110.00", "0.00")]
    out = []
    for o, d, b, q, g, disc in rows:
        gross, rate = Decimal(g), Decimal(disc)
        out.append((o, 1, dt.date.fromisoformat(d), o, 10 + o, b, "skincare", q, gross / q, rate,
                    None, gross, gross * (1 - rate)))
    return spark.createDataFrame(out, LINE_SCHEMA)


def lines_with_week_after(spark):
    """``lines`` plus one order of each brand in the week after the campaign."""
    extra = [(5, 1, dt.date(2024, 1, 16), 5, 15, "a", "skincare", 8, Decimal("10.00"),
              Decimal("0.00"), None, Decimal("80.00"), Decimal("80.00")),
             (6, 1, dt.date(2024, 1, 20), 6, 16, "b", "skincare", 11, Decimal("11.00"),
              Decimal("0.00"), None, Decimal("121.00"), Decimal("121.00"))]
    return lines(spark).unionByName(spark.createDataFrame(extra, LINE_SCHEMA))


PROMO_SCHEMA = ("promo_id bigint, promo_name string, brand string, category string, "
                "start_date date, end_date date, discount_rate decimal(5,4), coupon_code string, "
                "channel string")


def promotions(spark):
    return spark.createDataFrame(
        [(1, "a week", " A ", None, dt.date(2024, 1, 8), dt.date(2024, 1, 15), Decimal("0.2"),
          None, "email")], PROMO_SCHEMA)
