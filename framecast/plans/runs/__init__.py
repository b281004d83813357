"""Entry points for resumable multi-stage pipelines."""
