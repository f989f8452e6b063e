-- Rows per shard, and how many are repeats, unusable, late, or purchases without revenue.
WITH hits AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id FROM site_events
), uniques AS (
  SELECT shard_date, count(*) AS rows FROM (SELECT DISTINCT * FROM site_events) GROUP BY shard_date
)
SELECT h.shard_date, lag(h.shard_date) OVER (ORDER BY h.shard_date) AS previous_shard_date,
       count(*) AS hits, count(*) - any_value(u.rows) AS repeated_hits,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS without_user,
       count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NULL) AS without_session,
       count(*) FILTER (WHERE event_date < h.shard_date) AS late_hits,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_name = 'purchase' AND ecommerce.purchase_revenue IS NULL) AS purchases_without_revenue
FROM hits h JOIN uniques u ON u.shard_date = h.shard_date
GROUP BY h.shard_date
