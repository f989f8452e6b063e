SELECT channel, model, cell AS share, 100 * cell AS percent FROM (
  SELECT channel, model, cell FROM model_shares
  UNPIVOT INCLUDE NULLS (cell FOR model IN (first_click, last_click, linear, time_decay, position_based, markov, shapley)))
