-- Each step is the first hit of its name from the step before on; its session gives the channel.
WITH hits AS (
  SELECT user_pseudo_id AS user_id, event_name, event_timestamp AS happened,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
  FROM site_events WHERE user_pseudo_id IS NOT NULL
), h AS (SELECT * FROM hits WHERE ga_session_id IS NOT NULL),
s1 AS (SELECT user_id, min(row(happened, ga_session_id)) AS hit FROM h WHERE event_name = 'view_item' GROUP BY user_id),
s2 AS (SELECT user_id, min(row(happened, ga_session_id)) AS hit FROM h JOIN s1 USING (user_id)
       WHERE event_name = 'add_to_cart' AND happened >= s1.hit[1] GROUP BY user_id),
s3 AS (SELECT user_id, min(row(happened, ga_session_id)) AS hit FROM h JOIN s2 USING (user_id)
       WHERE event_name = 'begin_checkout' AND happened >= s2.hit[1] GROUP BY user_id),
s4 AS (SELECT user_id, min(row(happened, ga_session_id)) AS hit FROM h JOIN s3 USING (user_id)
       WHERE event_name = 'purchase' AND happened >= s3.hit[1] GROUP BY user_id),
reached AS (
  SELECT 1 AS step_number, 'view_item' AS step, s1.*, user_id IN (SELECT user_id FROM s2) AS goes_on FROM s1
  UNION ALL SELECT 2, 'add_to_cart', s2.*, user_id IN (SELECT user_id FROM s3) FROM s2
  UNION ALL SELECT 3, 'begin_checkout', s3.*, user_id IN (SELECT user_id FROM s4) FROM s3
  UNION ALL SELECT 4, 'purchase', s4.*, false FROM s4
)
SELECT step_number, step, channel, count(*) AS users, count(*) FILTER (WHERE goes_on) AS continued
FROM reached JOIN sessions ON sessions.user_id = reached.user_id AND sessions.ga_session_id = reached.hit[2]
JOIN (MAP_CHANNEL) AS media USING (channel_medium)
GROUP BY step_number, step, channel
