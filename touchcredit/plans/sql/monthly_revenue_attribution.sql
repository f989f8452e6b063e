-- Credit of each touch of a purchase journey under the five rule models, summed by month and channel.
WITH t AS (
  SELECT user_id, ga_session_id, substr(purchase_date, 1, 6) AS month, revenue, channel_list[i + 1] AS channel, i, len(channel_list) AS n
  FROM (SELECT *, unnest(range(0, len(channel_list))) AS i FROM (PURCHASE_JOURNEYS))
), d AS (
  SELECT *, pow(0.5, floor((n - 1 - i) / 7)) AS raw FROM t
), w AS (
  SELECT month, channel, revenue,
         CASE WHEN i = 0 THEN 1.0 ELSE 0.0 END AS first_click,
         CASE WHEN i = n - 1 THEN 1.0 ELSE 0.0 END AS last_click,
         1.0 / n AS linear,
         raw / sum(raw) OVER (PARTITION BY user_id, ga_session_id) AS time_decay,
         CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5 WHEN i = 0 OR i = n - 1 THEN 0.4 ELSE 0.2 / (n - 2) END AS position_based
  FROM d
)
SELECT month, model, channel, sum(credit) AS purchases, sum(credit * revenue) AS revenue
FROM w UNPIVOT (credit FOR model IN (first_click, last_click, linear, time_decay, position_based))
GROUP BY month, model, channel
