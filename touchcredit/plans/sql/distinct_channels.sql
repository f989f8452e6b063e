WITH d AS (SELECT DISTINCT unnest(channel_list) AS channel FROM journeys)
SELECT channel, count(*) OVER () AS channel_count FROM d ORDER BY channel
