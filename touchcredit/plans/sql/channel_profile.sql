-- Highest and lowest model of the channel matching ' Paid_Search ' (trimmed, case-insensitive).
WITH c AS (
  SELECT channel, model, cell * 100 AS pct, idx FROM (
    SELECT channel, unnest(['first_click', 'last_click', 'linear', 'time_decay', 'position_based', 'markov', 'shapley']) AS model,
           unnest([first_click, last_click, linear, time_decay, position_based, markov, shapley]) AS cell,
           unnest(range(7)) AS idx
    FROM model_shares
    WHERE lower(trim(channel)) = 'paid_search')
  WHERE cell IS NOT NULL
), hi AS (
  SELECT channel, model AS highest_model, pct AS highest_percent FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY round(pct, 9) DESC, idx) AS rn FROM c) WHERE rn = 1
), lo AS (
  SELECT channel, model AS lowest_model, pct AS lowest_percent FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY round(pct, 9), idx) AS rn FROM c) WHERE rn = 1
)
SELECT hi.channel, highest_model, highest_percent, lowest_model, lowest_percent,
       highest_percent - lowest_percent AS spread_points,
       CASE WHEN highest_percent - lowest_percent > 5 THEN 'high' ELSE 'low' END AS uncertainty
FROM hi JOIN lo USING (channel)
