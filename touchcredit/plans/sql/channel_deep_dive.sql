-- Per compared channel: highest and lowest model (ties to the earlier model), spread,
-- uncertainty above 5 points, and the channel's journey reach and positions (0 when absent).
WITH c AS (SELECT * FROM (COMPARE_MODELS)),
cells AS (
  SELECT channel,
         unnest(['first_click', 'last_click', 'linear', 'time_decay', 'position_based', 'markov', 'shapley']) AS model,
         unnest([first_click, last_click, linear, time_decay, position_based, markov, shapley]) * 100 AS pct,
         unnest(range(7)) AS idx
  FROM c
), hi AS (
  SELECT channel, model AS highest_model, pct AS hp FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY round(pct, 9) DESC, idx) AS rn FROM cells) WHERE rn = 1
), lo AS (
  SELECT channel, model AS lowest_model, pct AS lp FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY round(pct, 9), idx) AS rn FROM cells) WHERE rn = 1
), st AS (SELECT * FROM (CHANNEL_JOURNEY_STATS)),
po AS (SELECT * FROM (CHANNEL_POSITIONS))
SELECT hi.channel, highest_model, lowest_model, hp - lp AS spread_points,
       CASE WHEN hp - lp > 5 THEN 'high' ELSE 'low' END AS uncertainty,
       coalesce(st.journeys, 0) AS journeys, coalesce(st.conversions, 0) AS conversions,
       coalesce(st.conversion_rate_pct, 0.0) AS conversion_rate_pct,
       coalesce(po.first, 0) AS first, coalesce(po.middle, 0) AS middle, coalesce(po.last, 0) AS last
FROM hi JOIN lo USING (channel) LEFT JOIN st ON st.channel = hi.channel LEFT JOIN po ON po.channel = hi.channel
