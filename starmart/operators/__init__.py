"""Table-agnostic DataFrame transformations for data modelling."""
