CAST(sign(sum(discounted)) * ((2 * abs(sum(discounted)) + count(discounted) * 100000000)
                              // nullif(count(discounted) * 200000000, 0))::BIGINT * 0.01
     AS DECIMAL(10, 2))
