"""Silver and gold table definitions, written as pure DataFrame transformations."""
