SELECT user_pseudo_id, event_timestamp, event_name,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
FROM site_events
