WITH c AS (
  SELECT channel, model, cell FROM model_shares
  UNPIVOT INCLUDE NULLS (cell FOR model IN (first_click, last_click, linear, time_decay, position_based, markov, shapley))
), v AS (
  SELECT channel, model, CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS x FROM c
)
SELECT channel, model, CASE WHEN sum(x) OVER (PARTITION BY model) > 0
                            THEN x / sum(x) OVER (PARTITION BY model) ELSE x END AS share
FROM v
