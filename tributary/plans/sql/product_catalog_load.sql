SELECT product_id, category, item, size,
       round(try_cast(trim(cogs, E' \t\n\r') AS DECIMAL(38, 10)), 2)::DECIMAL(10, 2) AS cogs,
       round(try_cast(trim(price, E' \t\n\r') AS DECIMAL(38, 10)), 2)::DECIMAL(10, 2) AS price,
       try_cast(trim(inventory_level, E' \t\n\r') AS INTEGER) AS inventory_level,
       coalesce(lower(contains_fruit) = 'true', false) AS contains_fruit,
       coalesce(lower(contains_veggies) = 'true', false) AS contains_veggies,
       coalesce(lower(contains_nuts) = 'true', false) AS contains_nuts,
       coalesce(lower(contains_caffeine) = 'true', false) AS contains_caffeine,
       try_cast(trim(propensity_to_buy, E' \t\n\r') AS INTEGER) AS propensity_to_buy
FROM product_rows
