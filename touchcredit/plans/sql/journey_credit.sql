-- Per-touch weights of the five rule models for converting journeys.
WITH t AS (
  SELECT user_id, channel_list[i + 1] AS channel, i, len(channel_list) AS n
  FROM (SELECT *, unnest(range(0, len(channel_list))) AS i FROM journeys WHERE has_conversion = 1)
), td AS (
  SELECT *, pow(0.5, floor((n - 1 - i) / 7)) AS raw FROM t
), w AS (
  SELECT user_id, CAST(i + 1 AS INTEGER) AS touchpoint_number, channel,
         CASE WHEN i = 0 THEN 1.0 ELSE 0.0 END AS first_click,
         CASE WHEN i = n - 1 THEN 1.0 ELSE 0.0 END AS last_click,
         1.0 / n AS linear,
         raw / sum(raw) OVER (PARTITION BY user_id) AS time_decay,
         CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5 WHEN i = 0 OR i = n - 1 THEN 0.4 ELSE 0.2 / (n - 2) END
           AS position_based
  FROM td
)
SELECT user_id, model, touchpoint_number, channel, credit FROM w
  UNPIVOT (credit FOR model IN (first_click, last_click, linear, time_decay, position_based))
