-- One digest row per compared channel: shares, gap (0.5-point labels), removal effect,
-- sequence share and the journey KPIs repeated on every row.
WITH c AS (SELECT * FROM (COMPARE_MODELS)),
r AS (SELECT * FROM (MARKOV)),
k AS (SELECT * FROM (JOURNEY_KPIS))
SELECT c.channel, c.first_click, c.last_click, c.linear, c.time_decay, c.position_based, c.markov, c.shapley,
       (c.markov - c.last_click) * 100 AS delta_points,
       CASE WHEN (c.markov - c.last_click) * 100 > 0.5 THEN 'undervalued'
            WHEN (c.markov - c.last_click) * 100 < -0.5 THEN 'overvalued' ELSE 'similar' END AS direction,
       coalesce(r.removal_effect, 0.0) AS removal_effect,
       s.lstm_deep_learning,
       k.journeys, k.converting, k.conversion_rate_pct, k.mean_length, k.total_revenue
FROM c LEFT JOIN r ON r.channel = c.channel LEFT JOIN sequence_shares s ON s.channel = c.channel CROSS JOIN k
