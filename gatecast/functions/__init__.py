"""Scalar column expressions that compute one value per row."""
