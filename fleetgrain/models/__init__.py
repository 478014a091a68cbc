"""Training, tuning, explainability and persistence for driver scoring models."""
