SELECT user_id, journey_medium_path, journey_source_path, has_conversion,
       coalesce(conversion_value, 0.0) AS conversion_value, journey_length, first_visit_date, last_visit_date,
       journey_path, string_split(channel_list, '|') AS channel_list
FROM journey_snapshots
WHERE has_conversion IN (0, 1) AND channel_list IS NOT NULL AND channel_list <> ''
