SELECT user_pseudo_id, event_timestamp, event_name,
       CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
       CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue ELSE 0.0 END AS purchase_value
FROM site_events
