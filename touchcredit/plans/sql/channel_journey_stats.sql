WITH d AS (SELECT unnest(list_distinct(channel_list)) AS channel, has_conversion FROM journeys)
SELECT channel, count(*) AS journeys, count(*) FILTER (WHERE has_conversion = 1) AS conversions,
       100.0 * count(*) FILTER (WHERE has_conversion = 1) / count(*) AS conversion_rate_pct
FROM d GROUP BY channel
