-- The journey table: user paths with the medium path mapped piece by piece to channels.
WITH mapped AS (
  SELECT *, list_transform(string_split(journey_medium_path, ' > '), lambda m:
    CASE lower(regexp_replace(m, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
      WHEN 'organic' THEN 'organic_search'
      WHEN 'cpc' THEN 'paid_search'
      WHEN '(direct)' THEN 'direct'
      WHEN '(none)' THEN 'direct'
      WHEN 'social' THEN 'social'
      WHEN 'email' THEN 'email'
      WHEN 'referral' THEN 'referral'
      WHEN 'display' THEN 'display'
      WHEN 'affiliate' THEN 'affiliate'
      ELSE 'other' END) AS channel_list
  FROM user_paths
)
SELECT user_id, journey_medium_path, journey_source_path,
       CAST(coalesce(has_conversion, 0) AS INTEGER) AS has_conversion,
       coalesce(conversion_value, 0.0) AS conversion_value,
       journey_length, first_visit_date, last_visit_date,
       array_to_string(channel_list, ' > ') AS journey_path,
       channel_list
FROM mapped
