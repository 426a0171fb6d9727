"""Extraction of labelled kill features from decoded match telemetry."""
