SELECT journey_path, count(*) AS journeys, count(*) FILTER (WHERE has_conversion = 1) AS conversions,
       count(*) FILTER (WHERE has_conversion = 1) / count(*) AS conversion_rate
FROM journeys GROUP BY journey_path ORDER BY journeys DESC, journey_path
