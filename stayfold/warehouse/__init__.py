"""Bronze, silver and gold table definitions, and the catalog for accessing them."""
