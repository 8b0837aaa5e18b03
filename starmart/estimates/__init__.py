"""Approximate and predictive analytics: sketches, trends and classification models."""
