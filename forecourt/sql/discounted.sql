-- The price less its discount, in hundred-millionths of a cent.
CASE WHEN discount BETWEEN 0 AND 100
     THEN (price * 100)::HUGEINT
          * ((100 - round(printf('%.15g', discount)::DECIMAL(38, 24), 6)) * 1000000)::HUGEINT END
