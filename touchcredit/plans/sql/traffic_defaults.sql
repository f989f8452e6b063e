SELECT user_pseudo_id, event_timestamp,
       coalesce(nullif(traffic_source.medium, ''), '(none)') AS channel_medium,
       coalesce(nullif(traffic_source.source, ''), '(direct)') AS channel_source
FROM site_events
