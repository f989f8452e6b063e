-- One row per (user, session id): earliest hit's traffic (ties to least medium, source),
-- least date and timestamp, purchase flag and the larger purchase value.
WITH hits AS (
  SELECT user_pseudo_id AS user_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_date,
         event_timestamp,
         coalesce(nullif(traffic_source.medium, ''), '(none)') AS channel_medium,
         coalesce(nullif(traffic_source.source, ''), '(direct)') AS channel_source,
         CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
         CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue ELSE 0.0 END AS purchase_value
  FROM site_events
), ident AS (
  SELECT * FROM hits WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
), firsts AS (
  SELECT user_id, ga_session_id, channel_medium, channel_source,
         row_number() OVER (PARTITION BY user_id, ga_session_id
                            ORDER BY event_timestamp, channel_medium, channel_source) AS rn
  FROM ident
)
SELECT a.user_id, a.ga_session_id, a.event_date, f.channel_medium, f.channel_source,
       a.has_purchase, a.purchase_value, a.session_start
FROM (
  SELECT user_id, ga_session_id, min(event_date) AS event_date, CAST(max(is_purchase) AS INTEGER) AS has_purchase,
         max(purchase_value) AS purchase_value, min(event_timestamp) AS session_start
  FROM ident GROUP BY user_id, ga_session_id
) a JOIN firsts f ON f.user_id = a.user_id AND f.ga_session_id = a.ga_session_id AND f.rn = 1
