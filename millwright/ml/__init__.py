"""Fault detection and failure prediction models, trained on historical data to score later data."""
