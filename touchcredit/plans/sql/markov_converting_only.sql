-- Markov shares computed from converting journeys only.
SELECT channel, removal_effect,
       CASE WHEN sum(removal_effect) OVER () > 0 THEN removal_effect / sum(removal_effect) OVER () ELSE 0.0 END AS share
FROM (MARKOV_CONVERTING_REMOVAL_EFFECTS)
