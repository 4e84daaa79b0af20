"""Profile feed files without loading them: headers, records, columns and drift over time."""
