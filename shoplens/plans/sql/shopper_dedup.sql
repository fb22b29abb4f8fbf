WITH k AS (SELECT customer_id, signup_at, lower(trim(email)) AS email_key FROM shoppers WHERE email IS NOT NULL AND lower(trim(email)) <> ''),
g AS (SELECT email_key, count(*) AS group_size, arg_min(customer_id, (signup_at, customer_id)) AS primary_customer_id FROM k GROUP BY ALL)
SELECT customer_id, email_key, group_size, primary_customer_id FROM k JOIN g USING (email_key) WHERE group_size >= 2
