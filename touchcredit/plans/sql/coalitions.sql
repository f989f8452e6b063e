-- Journeys per set of the four most recently touched distinct channels.
WITH r AS (
  SELECT has_conversion, list_reverse(channel_list) AS rev FROM journeys
), d AS (
  SELECT has_conversion,
         list_sort(list_filter(rev, lambda x, i: list_position(rev, x) = i)[1:4]) AS coalition
  FROM r
)
SELECT coalition, count(*) AS journeys, count(*) FILTER (WHERE has_conversion = 1) AS conversions,
       count(*) FILTER (WHERE has_conversion = 1) / count(*) AS conversion_rate
FROM d GROUP BY coalition
