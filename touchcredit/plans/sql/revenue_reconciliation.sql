-- Every purchase hit with the first reason that keeps it out of the journeys' revenue.
WITH hits AS (
  SELECT event_date, event_name, user_pseudo_id AS user_id, ecommerce.purchase_revenue AS revenue,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         row_number() OVER (PARTITION BY s) AS copy
  FROM site_events AS s WHERE lower(event_name) = 'purchase'
), valued AS (
  SELECT hits.*, copy = 1 AND event_name = 'purchase' AND revenue = purchase_value AS stands
  FROM hits LEFT JOIN sessions USING (user_id, ga_session_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ga_session_id, stands ORDER BY event_date) AS place FROM valued
), told AS (
  SELECT substr(event_date, 1, 6) AS month, coalesce(revenue, 0.0) AS revenue,
         CASE WHEN copy > 1 THEN 'repeated' WHEN event_name <> 'purchase' THEN 'misnamed'
              WHEN user_id IS NULL THEN 'no_user' WHEN ga_session_id IS NULL THEN 'no_session'
              WHEN revenue IS NULL THEN 'no_revenue' WHEN NOT stands OR place > 1 THEN 'outranked'
              WHEN user_id NOT IN (SELECT user_id FROM journeys) THEN 'single_session' ELSE 'counted' END AS outcome
  FROM ranked
)
SELECT month, outcome, count(*) AS purchases, sum(revenue) AS revenue FROM told GROUP BY month, outcome
