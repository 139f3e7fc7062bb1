"""Statistical models of the store: load forecasting, change prediction, type suggestion and anomaly detection."""
