SELECT user_id || '_' || CAST(i - 1 AS VARCHAR) AS journey_id, user_id,
       CAST(i AS INTEGER) AS touchpoint_number, channel_list[i] AS channel,
       has_conversion = 1 AS conversion,
       CASE WHEN has_conversion = 1 THEN conversion_value ELSE 0.0 END AS conversion_value
FROM (SELECT *, unnest(range(1, len(channel_list) + 1)) AS i FROM journeys)
