"""Models trained on the ledger: classification, rule induction, forecasting, segmentation and anomaly detection."""
