-- Users with at least two sessions: medium and source paths in (start, id) order and totals.
SELECT user_id,
       string_agg(channel_medium, ' > ' ORDER BY session_start, ga_session_id) AS journey_medium_path,
       string_agg(channel_source, ' > ' ORDER BY session_start, ga_session_id) AS journey_source_path,
       max(has_purchase) AS has_conversion,
       sum(purchase_value) AS conversion_value,
       count(*) AS journey_length,
       min(event_date) AS first_visit_date,
       max(event_date) AS last_visit_date
FROM sessions
GROUP BY user_id
HAVING count(*) >= 2
