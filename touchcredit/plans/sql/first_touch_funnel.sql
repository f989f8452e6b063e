WITH f AS (SELECT channel_list[1] AS channel, has_conversion FROM journeys WHERE len(channel_list) > 0)
SELECT channel, count(*) AS journeys, count(*) FILTER (WHERE has_conversion = 1) AS conversions,
       100.0 * count(*) FILTER (WHERE has_conversion = 1) / count(*) AS conversion_rate_pct
FROM f GROUP BY channel ORDER BY journeys DESC, channel
