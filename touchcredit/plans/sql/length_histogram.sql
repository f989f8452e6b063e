SELECT journey_length, count(*) AS journeys, count(*) FILTER (WHERE has_conversion = 1) AS converting
FROM journeys GROUP BY journey_length ORDER BY journey_length
