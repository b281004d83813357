"""Train/test splitting and feature engineering."""
