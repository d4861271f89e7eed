WITH
-- include edges
SELECT a.date, a.source AS code_a, a.target AS code_b, a.rate AS rate_ab, b.rate AS rate_ba,
       a.rate * b.rate AS round_trip, abs(round_trip - 1) <= 0.005 AS is_consistent
FROM edges a JOIN edges b ON a.date = b.date AND a.source = b.target AND a.target = b.source
WHERE a.source < a.target
