WITH
-- include same_day_pairs
SELECT fact_id_1, fact_id_2, rate_1 / nullif(rate_2, 0) AS exchange_rate_ratio FROM pairs
