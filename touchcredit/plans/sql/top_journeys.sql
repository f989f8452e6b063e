SELECT has_conversion, CAST(rank AS INTEGER) AS rank, user_id, journey_path, journey_length, conversion_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY has_conversion ORDER BY journey_length DESC, user_id) AS rank
  FROM journeys)
WHERE rank <= 10
