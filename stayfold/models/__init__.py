"""Training, scoring, evaluation and quality gates for the price and cancellation models."""
