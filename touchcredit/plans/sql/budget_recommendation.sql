SELECT channel, (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 AS delta_points,
       CASE WHEN (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 > 2 THEN 'increase'
            WHEN (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 < -2 THEN 'decrease'
            ELSE 'maintain' END AS recommendation
FROM model_shares
