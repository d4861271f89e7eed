"""Models trained on daily returns."""
