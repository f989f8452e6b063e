SELECT channel, coalesce(last_click, 0.0) AS last_click, coalesce(markov, 0.0) AS markov,
       (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 AS delta_points,
       CASE WHEN (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 > 1 THEN 'undervalued'
            WHEN (coalesce(markov, 0.0) - coalesce(last_click, 0.0)) * 100 < -1 THEN 'overvalued'
            ELSE 'similar' END AS direction
FROM model_shares
