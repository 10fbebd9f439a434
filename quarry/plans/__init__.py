"""Report definitions: DataFrame -> DataFrame functions, with DuckDB statements of their results."""
