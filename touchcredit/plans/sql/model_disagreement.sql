WITH c AS (
  SELECT channel, model, cell FROM model_shares
  UNPIVOT INCLUDE NULLS (cell FOR model IN (first_click, last_click, linear, time_decay, position_based, markov, shapley))
)
SELECT channel, min(cell * 100) AS min_percent, max(cell * 100) AS max_percent,
       max(cell * 100) - min(cell * 100) AS spread_points
FROM c GROUP BY channel ORDER BY spread_points DESC NULLS LAST, channel
