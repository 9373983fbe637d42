"""ML models for segmentation, churn risk, payment failure risk and revenue forecasting."""
