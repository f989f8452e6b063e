-- Saved against current share of every channel and model; missing shares count as 0.
WITH models AS (
  SELECT unnest(['first_click', 'last_click', 'linear', 'time_decay', 'position_based', 'markov', 'shapley']) AS model
), saved AS (
  UNPIVOT (SELECT channel, first_click, last_click, linear, time_decay, position_based, markov, shapley FROM model_shares)
  ON first_click, last_click, linear, time_decay, position_based, markov, shapley INTO NAME model VALUE share
), current_shares AS (
  UNPIVOT (SELECT * FROM (COMPARE_MODELS))
  ON first_click, last_click, linear, time_decay, position_based, markov, shapley INTO NAME model VALUE share
), channels AS (
  SELECT channel FROM model_shares UNION SELECT channel FROM current_shares
), aligned AS (
  SELECT c.channel, m.model,
         CASE WHEN s.share IS NULL OR isnan(s.share) THEN 0.0 ELSE s.share END AS saved_share,
         coalesce(n.share, 0.0) AS current_share
  FROM channels c CROSS JOIN models m
  LEFT JOIN saved s ON s.channel = c.channel AND s.model = m.model
  LEFT JOIN current_shares n ON n.channel = c.channel AND n.model = m.model
)
SELECT *, 100 * (current_share - saved_share) AS drift_points FROM aligned
