"""Business rules as column expressions, using only built-in Spark functions (no UDFs)."""
