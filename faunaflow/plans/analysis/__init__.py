"""Statistics and models over the warehouse."""
