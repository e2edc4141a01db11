"""Statistical and machine learning models for filings, with distributed training and inference."""
