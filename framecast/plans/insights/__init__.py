"""Data quality checks and reporting tables for the planning charts."""
