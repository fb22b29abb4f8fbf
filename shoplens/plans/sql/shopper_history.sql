SELECT customer_id, version, email, city, loyalty_tier, marketing_opt_in, valid_from, valid_to, is_current FROM profile_versions
