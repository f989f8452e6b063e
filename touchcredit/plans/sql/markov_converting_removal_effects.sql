-- Removal effects by pushing probability mass from (start) through the transition graph for
-- 200 steps, once with every channel in place and once per channel with the moves into it
-- sent to (null); the mass that reaches (conversion) is the conversion probability.
WITH RECURSIVE w AS (
  SELECT ['(start)'] || channel_list || [CASE WHEN has_conversion = 1 THEN '(conversion)' ELSE '(null)' END] AS walk
  FROM journeys WHERE has_conversion = 1
), pairs AS (
  SELECT walk[i] AS from_state, walk[i + 1] AS to_state
  FROM (SELECT walk, unnest(range(1, len(walk))) AS i FROM w)
), counts AS (
  SELECT from_state, to_state, count(*) AS n FROM pairs WHERE from_state <> to_state GROUP BY ALL
), t AS (
  SELECT from_state, to_state, n / sum(n) OVER (PARTITION BY from_state) AS p FROM counts
), channels AS (
  SELECT DISTINCT from_state AS channel FROM t WHERE from_state <> '(start)'
), removals AS (
  SELECT channel AS removed FROM channels UNION ALL SELECT '' AS removed
), edges AS (
  SELECT r.removed, t.from_state, CASE WHEN t.to_state = r.removed THEN '(null)' ELSE t.to_state END AS to_state, t.p
  FROM removals r JOIN t ON TRUE
), mass(removed, state, m, step) AS (
  SELECT removed, '(start)', 1.0::DOUBLE, 0 FROM removals
  UNION ALL
  SELECT x.removed, e.to_state, sum(x.m * e.p), any_value(x.step) + 1
  FROM mass x JOIN edges e ON e.removed = x.removed AND e.from_state = x.state
  WHERE x.step < 200 AND x.state NOT IN ('(conversion)', '(null)')
  GROUP BY x.removed, e.to_state
), prob AS (
  SELECT removed, coalesce(sum(m) FILTER (WHERE state = '(conversion)'), 0.0) AS p FROM mass GROUP BY removed
)
SELECT c.channel,
       CASE WHEN base.p > 0 THEN greatest(0.0, least(1.0, 1 - pc.p / base.p)) ELSE 0.0 END AS removal_effect
FROM channels c JOIN prob pc ON pc.removed = c.channel JOIN prob base ON base.removed = ''
