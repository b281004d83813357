"""Encoders and models. Everything is fitted by distributed aggregation or by MLlib."""
