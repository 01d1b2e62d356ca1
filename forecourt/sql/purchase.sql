brand_name, model_name, gasoline_consumption, color_name, phone, price, discount, sale_date
