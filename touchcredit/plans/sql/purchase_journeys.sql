-- Sessions numbered by the purchases before them; each purchase closes one journey.
WITH numbered AS (
  SELECT *, coalesce(sum(has_purchase) OVER (PARTITION BY user_id ORDER BY session_start, ga_session_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS purchase
  FROM sessions
)
SELECT user_id,
       max(ga_session_id) FILTER (WHERE has_purchase = 1) AS ga_session_id,
       max(event_date) FILTER (WHERE has_purchase = 1) AS purchase_date,
       coalesce(max(purchase_value) FILTER (WHERE has_purchase = 1), 0.0) AS revenue,
       min(event_date) AS first_visit_date,
       count(*) AS journey_length,
       list(channel ORDER BY session_start, ga_session_id) AS channel_list
FROM numbered JOIN (MAP_CHANNEL) AS media USING (channel_medium)
GROUP BY user_id, purchase HAVING max(has_purchase) = 1
