SELECT * FROM (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_date, event_timestamp, event_name, shard_date
  FROM site_events)
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
