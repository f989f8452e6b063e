WITH d AS (
  SELECT unnest(list_distinct(channel_list)) AS channel, channel_list AS l, len(channel_list) AS n FROM journeys
)
SELECT channel,
       count(*) FILTER (WHERE l[1] = channel) AS first,
       count(*) FILTER (WHERE n > 2 AND list_contains(l[2:n - 1], channel)) AS middle,
       count(*) FILTER (WHERE l[n] = channel) AS last
FROM d GROUP BY channel
