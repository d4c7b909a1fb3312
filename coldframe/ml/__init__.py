"""Training data, fitting, persistence and scoring for the irrigation classifier."""
