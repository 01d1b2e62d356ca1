SELECT count(*) FILTER (starts_with(phone, '+1')) AS persons_from_usa_count FROM car_customers
