CASE WHEN discount >= 0 AND discount < 100
     THEN printf('%.15g', price::DOUBLE / (1 - discount / 100))::DECIMAL(38, 2) END
