WITH $long_values
FROM long_values
