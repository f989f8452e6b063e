WITH s AS (
  SELECT coalition[1] AS channel, CAST(conversions AS DOUBLE) AS credit
  FROM (COALITIONS) WHERE len(coalition) = 1 AND conversions > 0
)
SELECT channel, credit, credit / sum(credit) OVER () AS share FROM s
