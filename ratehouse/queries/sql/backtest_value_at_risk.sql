WITH
-- include points,
histories AS (
    SELECT base_currency, currency_id, date, 1 - previous_rate / rate AS loss,
           list_reverse_sort(list(1 - previous_rate / rate) OVER (
               PARTITION BY base_currency, currency_id ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
           )) AS history
    FROM returns
),
tails AS (SELECT *, (len(history) + 99) // 100 AS k FROM histories WHERE len(history) >= 20)
SELECT base_currency, currency_id, date, loss, len(history)::INT AS history_days, history[k] AS value_at_risk,
       list_avg(history[:k]) AS expected_shortfall, loss > history[k] AS is_breach
FROM tails
