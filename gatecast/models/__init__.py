"""Regression models over sparse vectors, with their tuning and evaluation."""
