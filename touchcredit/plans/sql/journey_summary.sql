-- Headline KPIs, the number of channels and a map of touches per channel.
WITH k AS (SELECT * FROM (JOURNEY_KPIS)),
f AS (SELECT * FROM (CHANNEL_FREQUENCY))
SELECT k.*, (SELECT count(*) FROM f) AS channel_count,
       (SELECT map_from_entries(list((channel, touches))) FROM f) AS channel_touches
FROM k
