-- Adjacent state pairs of all walks (start, channels, conversion or null), self-pairs dropped.
WITH w AS (
  SELECT ['(start)'] || channel_list || [CASE WHEN has_conversion = 1 THEN '(conversion)' ELSE '(null)' END] AS walk
  FROM journeys
), p AS (
  SELECT walk[i] AS from_state, walk[i + 1] AS to_state
  FROM (SELECT walk, unnest(range(1, len(walk))) AS i FROM w)
), c AS (
  SELECT from_state, to_state, count(*) AS transitions FROM p WHERE from_state <> to_state GROUP BY ALL
)
SELECT from_state, to_state, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_state) AS probability
FROM c
