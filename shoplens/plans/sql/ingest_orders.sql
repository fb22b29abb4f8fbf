SELECT order_id, customer_id, visitor_id, order_ts, CAST(order_ts AS DATE) AS order_date, channel,
  lower(trim(status)) AS status, nullif(upper(trim(coupon_code)), '') AS coupon_code, subtotal, discount_total,
  shipping_fee, total_amount, payment_method, trim(ship_city) AS ship_city
FROM shop_orders
WHERE total_amount >= 0 AND total_amount = subtotal - discount_total + shipping_fee
