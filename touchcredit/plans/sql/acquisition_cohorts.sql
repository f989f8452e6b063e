-- Every user has a first session; each session falls into a week counted from it.
WITH firsts AS (
  SELECT user_id, session_start AS since, substr(event_date, 1, 6) AS cohort_month, channel
  FROM sessions JOIN (MAP_CHANNEL) AS media USING (channel_medium)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start, ga_session_id) = 1
), weekly AS (
  SELECT cohort_month, channel, CAST((session_start - since) // 604800000000 AS INTEGER) AS week,
         count(DISTINCT user_id) AS active_users,
         count(DISTINCT user_id) FILTER (WHERE has_purchase = 1) AS buyers,
         coalesce(sum(purchase_value), 0.0) AS revenue
  FROM sessions JOIN firsts USING (user_id) GROUP BY ALL
)
SELECT cohort_month, channel, week,
       (SELECT count(*) FROM firsts f WHERE f.cohort_month = w.cohort_month AND f.channel = w.channel
        AND f.since + w.week * 604800000000 <= (SELECT max(session_start) FROM sessions)) AS observed_users,
       active_users, buyers, revenue
FROM weekly w
