SELECT m.*, s.lstm_deep_learning FROM model_shares m LEFT JOIN sequence_shares s ON m.channel = s.channel
