"""Evaluation of predicted win probabilities against observed outcomes."""
