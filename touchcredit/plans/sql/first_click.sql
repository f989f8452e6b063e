-- Channel credit and share under the first_click rule model.
WITH c AS (
  SELECT channel, sum(credit) AS conversions FROM (JOURNEY_CREDIT) WHERE model = 'first_click'
  GROUP BY channel HAVING sum(credit) > 0
)
SELECT channel, conversions, conversions / sum(conversions) OVER () AS share FROM c
