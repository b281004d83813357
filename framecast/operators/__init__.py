"""Reusable DataFrame transformations that give exact results under heavy key skew."""
