"""Column expressions: every function here maps Columns to a Column and stays
inside Spark's generated code (no Python UDFs)."""
