SELECT count(*) AS journeys,
       count(*) FILTER (WHERE has_conversion = 1) AS converting,
       count(*) - count(*) FILTER (WHERE has_conversion = 1) AS non_converting,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE has_conversion = 1) / count(*) END
         AS conversion_rate_pct,
       avg(journey_length) AS mean_length,
       coalesce(sum(conversion_value), 0.0) AS total_revenue
FROM journeys
