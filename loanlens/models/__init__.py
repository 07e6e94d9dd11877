"""Feature engineering, training and persistence for the loan default models."""
