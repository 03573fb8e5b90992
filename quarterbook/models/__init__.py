"""Spark ML models trained on the full dataset."""
