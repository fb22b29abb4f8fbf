-- Type-2 profile versions: snapshot plus change feed, same-time updates merged
-- (greatest value), pre-signup updates amend version 1, deletion closes.
WITH k AS (SELECT DISTINCT u.* FROM shopper_updates u WHERE customer_id IN (SELECT customer_id FROM shoppers)),
g AS (SELECT customer_id, changed_at, max(email) AS email, max(city) AS city, max(loyalty_tier) AS loyalty_tier,
             max(marketing_opt_in) AS marketing_opt_in, coalesce(max(is_deleted), false) AS is_deleted FROM k GROUP BY ALL),
r AS (
  SELECT customer_id, signup_at, email, address.city AS city, loyalty_tier, marketing_opt_in, false AS is_deleted,
         signup_at AS eff, 0 AS kind, signup_at AS changed_at FROM shoppers
  UNION ALL
  SELECT g.customer_id, s.signup_at, g.email, g.city, g.loyalty_tier, g.marketing_opt_in, g.is_deleted,
         greatest(g.changed_at, s.signup_at), 1, g.changed_at FROM g JOIN shoppers s USING (customer_id)
), f AS (
  SELECT customer_id, signup_at, eff, kind, changed_at, is_deleted,
    coalesce(max(CAST(is_deleted AS INT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS del_before,
    last_value(email IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS email,
    last_value(city IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
    last_value(loyalty_tier IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS loyalty_tier,
    last_value(marketing_opt_in IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS marketing_opt_in
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY eff, kind, changed_at)
), f2 AS (
  SELECT *, {'email': email, 'city': city, 'loyalty_tier': loyalty_tier, 'marketing_opt_in': marketing_opt_in} AS st,
    lag({'email': email, 'city': city, 'loyalty_tier': loyalty_tier, 'marketing_opt_in': marketing_opt_in}) OVER (PARTITION BY customer_id ORDER BY eff, kind, changed_at) AS pst
  FROM f WHERE del_before = 0
), s AS (
  SELECT customer_id, eff, arg_max(st, (kind, changed_at)) AS st, max(CAST(is_deleted AS INT)) AS del,
    max(CASE WHEN kind = 1 AND st IS DISTINCT FROM pst THEN changed_at END) AS last_change
  FROM f2 GROUP BY customer_id, eff
), s2 AS (
  SELECT *, lag(st) OVER (PARTITION BY customer_id ORDER BY eff) AS pst,
         row_number() OVER (PARTITION BY customer_id ORDER BY eff) AS n FROM s
), m AS (
  SELECT *, n = 1 OR (del = 0 AND st IS DISTINCT FROM pst) AS starts FROM s2
), m2 AS (
  SELECT *, lead(eff) OVER (PARTITION BY customer_id ORDER BY eff) AS nxt,
    sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY eff) AS version
  FROM m WHERE starts OR del = 1
)
SELECT customer_id, CAST(version AS INT) AS version, st.email AS email, st.city AS city, st.loyalty_tier AS loyalty_tier,
  st.marketing_opt_in AS marketing_opt_in, eff AS valid_from,
  CASE WHEN n = 1 AND del = 1 THEN eff ELSE nxt END AS valid_to,
  (CASE WHEN n = 1 AND del = 1 THEN eff ELSE nxt END) IS NULL AS is_current, coalesce(last_change, eff) AS updated_at
FROM m2 WHERE starts
