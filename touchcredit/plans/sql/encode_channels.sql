SELECT user_id, list_transform(channel_list, lambda c: CAST(CASE c
  WHEN 'organic_search' THEN 0 WHEN 'paid_search' THEN 1 WHEN 'direct' THEN 2 WHEN 'referral' THEN 3
  WHEN 'other' THEN 4 WHEN 'social' THEN 5 WHEN 'email' THEN 6 WHEN 'display' THEN 7 WHEN 'affiliate' THEN 8
  ELSE 4 END AS INTEGER)) AS channel_ids
FROM journeys
