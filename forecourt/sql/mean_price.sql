CAST(sign(sum(price)) * ((2 * abs(sum(price) * 100)::HUGEINT + count(price))
                         // nullif(2 * count(price), 0))::BIGINT * 0.01 AS DECIMAL(10, 2))
