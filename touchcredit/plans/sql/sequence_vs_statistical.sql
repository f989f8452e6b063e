SELECT coalesce(m.channel, s.channel) AS channel, coalesce(m.markov, 0.0) AS markov,
       coalesce(m.last_click, 0.0) AS last_click, coalesce(s.lstm_deep_learning, 0.0) AS lstm_deep_learning
FROM model_shares m FULL OUTER JOIN sequence_shares s ON m.channel = s.channel
