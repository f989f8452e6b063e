SELECT p95, CAST(least(floor(p95), 8) AS INTEGER) AS max_len
FROM (SELECT quantile_cont(journey_length, 0.95) AS p95 FROM journeys)
