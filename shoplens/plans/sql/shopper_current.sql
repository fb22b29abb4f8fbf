SELECT customer_id, email, lower(trim(email)) AS email_key, city, loyalty_tier, marketing_opt_in, updated_at
FROM profile_versions WHERE is_current
