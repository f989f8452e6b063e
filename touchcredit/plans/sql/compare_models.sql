-- The seven models' shares side by side, 0.0 where a model has no row, by markov then channel.
WITH m AS (
  SELECT 'first_click' AS model, channel, share FROM (FIRST_CLICK)
  UNION ALL SELECT 'last_click', channel, share FROM (LAST_CLICK)
  UNION ALL SELECT 'linear', channel, share FROM (LINEAR)
  UNION ALL SELECT 'time_decay', channel, share FROM (TIME_DECAY)
  UNION ALL SELECT 'position_based', channel, share FROM (POSITION_BASED)
  UNION ALL SELECT 'markov', channel, share FROM (MARKOV)
  UNION ALL SELECT 'shapley', channel, share FROM (SHAPLEY)
)
SELECT channel,
       coalesce(max(share) FILTER (WHERE model = 'first_click'), 0.0) AS first_click,
       coalesce(max(share) FILTER (WHERE model = 'last_click'), 0.0) AS last_click,
       coalesce(max(share) FILTER (WHERE model = 'linear'), 0.0) AS linear,
       coalesce(max(share) FILTER (WHERE model = 'time_decay'), 0.0) AS time_decay,
       coalesce(max(share) FILTER (WHERE model = 'position_based'), 0.0) AS position_based,
       coalesce(max(share) FILTER (WHERE model = 'markov'), 0.0) AS markov,
       coalesce(max(share) FILTER (WHERE model = 'shapley'), 0.0) AS shapley
FROM m GROUP BY channel
ORDER BY markov DESC, channel
