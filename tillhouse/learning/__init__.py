"""Models trained on transactions: fraud scoring, branch volume forecasting and load anomaly detection."""
