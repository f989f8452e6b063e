-- Markov shares: each channel's removal effect over the sum of effects (0 when that sum is 0).
SELECT channel, removal_effect,
       CASE WHEN sum(removal_effect) OVER () > 0 THEN removal_effect / sum(removal_effect) OVER () ELSE 0.0 END AS share
FROM (MARKOV_REMOVAL_EFFECTS)
