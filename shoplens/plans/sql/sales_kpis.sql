SELECT month, revenue, orders, buyers,
       CAST(revenue AS DOUBLE) / nullif(orders, 0) AS aov,
       CAST(revenue AS DOUBLE) / nullif(buyers, 0) AS revenue_per_buyer,
       CAST(identified_orders AS DOUBLE) / nullif(buyers, 0) AS orders_per_buyer
FROM monthly_kpis
