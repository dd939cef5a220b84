"""Column expressions for JSON, schema validation, file names, HTTP statuses and timestamps."""
