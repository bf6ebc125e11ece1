"""Training, scoring and persistence of regression models."""
