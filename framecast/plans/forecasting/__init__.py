"""Demand model training, explainability and inference."""
