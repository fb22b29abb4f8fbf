"""Declared schemas of the store's raw exports.

Raw files are always read with these schemas instead of inferring one, so a
changed export fails loudly and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

WEB_EVENTS = (
    "event_id bigint, visitor_id bigint, customer_id bigint, event_time timestamp_ntz, "
    "event_type string, product_id bigint, order_id bigint, page_url string, referrer string, "
    "utm_source string, device string, search_query string, payload string, "
    "received_at timestamp_ntz"
)
SHOPPERS = (
    "customer_id bigint, email string, full_name string, signup_at timestamp_ntz, "
    "country string, address struct<street:string,postcode:string,city:string>, "
    "birth_date date, gender string, marketing_opt_in boolean, loyalty_tier string, "
    "acquisition_channel string"
)
SHOPPER_UPDATES = (
    "customer_id bigint, changed_at timestamp_ntz, email string, city string, "
    "loyalty_tier string, marketing_opt_in boolean, is_deleted boolean"
)
PRODUCTS = (
    "product_id bigint, sku string, product_name string, brand string, category string, "
    "subcategory string, list_price decimal(12,2), launched_on date, discontinued_on date, "
    "specs struct<material:string,color:string,volume_ml:int>, tags array<string>"
)
PROMOTIONS = (
    "promo_id bigint, promo_name string, brand string, category string, start_date date, "
    "end_date date, discount_rate decimal(5,4), coupon_code string, channel string"
)
SHOP_ORDERS = (
    "order_id bigint, customer_id bigint, visitor_id bigint, order_ts timestamp_ntz, "
    "channel string, status string, coupon_code string, subtotal decimal(14,2), "
    "discount_total decimal(14,2), shipping_fee decimal(10,2), total_amount decimal(14,2), "
    "payment_method string, ship_city string"
)
ORDER_LINES = (
    "order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(12,2), "
    "discount_rate decimal(5,4), promo_id bigint, gift_note string"
)
ORDER_UPDATES = (
    "order_id bigint, status string, changed_at timestamp_ntz, source string, tracking_no string"
)
RETURN_REQUESTS = (
    "return_id bigint, order_id bigint, line_no int, product_id bigint, "
    "requested_at timestamp_ntz, quantity int, reason string, status string, "
    "refund_amount decimal(12,2)"
)

STORE_SCHEMAS: dict[str, str] = {
    "web_events": WEB_EVENTS,
    "shoppers": SHOPPERS,
    "shopper_updates": SHOPPER_UPDATES,
    "products": PRODUCTS,
    "promotions": PROMOTIONS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_updates": ORDER_UPDATES,
    "return_requests": RETURN_REQUESTS,
}


def struct_type(name: str) -> StructType:
    """The declared schema of a raw table as a ``StructType``."""
    return StructType.fromDDL(STORE_SCHEMAS[name])
