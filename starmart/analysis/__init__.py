"""Business analytics queries on the warehouse."""
