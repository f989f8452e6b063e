SELECT journey_path AS path, has_conversion = 1 AS conversion FROM journeys
