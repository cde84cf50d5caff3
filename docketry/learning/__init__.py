"""Models trained on past filings: classification, clustering, forecasting and anomaly detection."""
