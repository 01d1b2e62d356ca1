WITH $broken_checks
FROM broken_checks WHERE table_name IN ('car_brands', 'car_models', 'car_colors')
