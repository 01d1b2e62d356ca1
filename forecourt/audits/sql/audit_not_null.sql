WITH $missing_values
FROM missing_values
