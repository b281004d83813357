"""LLM review of issued forecasts and evaluation against actual demand."""
