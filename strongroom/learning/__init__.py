"""Models trained on vault data: segmentation, churn prediction, recommendations and traffic anomaly detection."""
