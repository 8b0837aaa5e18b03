"""A tested dimensional warehouse for a marketplace, built with PySpark."""

__version__ = "0.1.0"
