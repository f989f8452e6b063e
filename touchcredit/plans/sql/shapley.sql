-- Shapley credit by enumerating, for every coalition T with conversions and every member c,
-- the subsets S of T without c, weighted |S|! (|T|-|S|-1)! / |T|! times v(S + c) - v(S),
-- with v the conversion rate of the coalition (0 when empty or unseen).
WITH co AS (SELECT * FROM (COALITIONS)),
grand AS (SELECT coalition AS t, journeys FROM co WHERE conversions > 0),
expanded AS (
  SELECT t, journeys, mask, j, t[j] AS channel
  FROM (SELECT t, journeys, unnest(range(0, CAST(pow(2, len(t)) AS INTEGER))) AS mask FROM grand)
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(t) + 1)) AS j)
  WHERE (mask >> (j - 1)) & 1 = 0
), sets AS (
  SELECT t, journeys, channel,
         list_filter(t, lambda x, k: (mask >> (k - 1)) & 1 = 1) AS s,
         list_filter(t, lambda x, k: (mask >> (k - 1)) & 1 = 1 OR k = j) AS sc
  FROM expanded
), valued AS (
  SELECT sets.*, coalesce(a.conversion_rate, 0.0) AS v_sc,
         CASE WHEN len(s) = 0 THEN 0.0 ELSE coalesce(b.conversion_rate, 0.0) END AS v_s
  FROM sets LEFT JOIN co a ON a.coalition = sets.sc LEFT JOIN co b ON b.coalition = sets.s
), credit AS (
  SELECT channel,
         sum(CAST(factorial(CAST(len(s) AS INTEGER)) AS DOUBLE) * CAST(factorial(CAST(len(t) - len(s) - 1 AS INTEGER)) AS DOUBLE)
             / CAST(factorial(CAST(len(t) AS INTEGER)) AS DOUBLE) * (v_sc - v_s) * journeys) AS credit
  FROM valued GROUP BY channel
)
SELECT channel, credit, credit / sum(credit) OVER () AS share FROM credit
