"""Regressors, projections and autoencoders trained on distributed data, and their model registry."""
