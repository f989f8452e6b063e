WITH t AS (SELECT unnest(channel_list) AS channel FROM journeys),
c AS (SELECT channel, count(*) AS touches FROM t GROUP BY channel)
SELECT channel, touches, 100.0 * touches / sum(touches) OVER () AS percent FROM c
ORDER BY touches DESC, channel
