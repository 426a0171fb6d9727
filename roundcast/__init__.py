"""Kill features, win-probability models and match analytics for a round-based shooter."""

__version__ = "0.1.0"
