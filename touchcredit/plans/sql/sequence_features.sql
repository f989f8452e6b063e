-- The last max_len touches of each journey as [channel id / 8, i / (n - 1)] (1.0 when n = 1),
-- positions from the whole journey, right-padded with [-1, -1]; max_len = min(floor(p95), 8).
WITH cap AS (
  SELECT CAST(least(floor(quantile_cont(journey_length, 0.95)), 8) AS INTEGER) AS m FROM journeys
), j AS (
  SELECT user_id, has_conversion, len(channel_list) AS n,
         list_transform(channel_list, lambda c: CASE c
           WHEN 'organic_search' THEN 0 WHEN 'paid_search' THEN 1 WHEN 'direct' THEN 2 WHEN 'referral' THEN 3
           WHEN 'other' THEN 4 WHEN 'social' THEN 5 WHEN 'email' THEN 6 WHEN 'display' THEN 7
           WHEN 'affiliate' THEN 8 ELSE 4 END) AS ids
  FROM journeys
)
SELECT user_id,
       list_transform(range(cap.m), lambda k:
         CASE WHEN k < least(n, cap.m)
              THEN [CAST(ids[greatest(n - cap.m, 0) + k + 1] / 8 AS FLOAT),
                    CAST(CASE WHEN n = 1 THEN 1.0 ELSE (greatest(n - cap.m, 0) + k) / (n - 1) END AS FLOAT)]
              ELSE [CAST(-1 AS FLOAT), CAST(-1 AS FLOAT)] END) AS features,
       CAST(has_conversion AS FLOAT) AS label
FROM j CROSS JOIN cap
