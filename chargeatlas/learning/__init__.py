"""Statistical models for adoption curves, imputation, service zones and anomaly scoring."""
