"""Column expressions using only Spark built-ins: text splitting, strict casts and money arithmetic."""
