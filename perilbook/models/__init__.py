"""Statistical models for the portfolio: pricing, imputation, renewal, segmentation and anomalies."""
