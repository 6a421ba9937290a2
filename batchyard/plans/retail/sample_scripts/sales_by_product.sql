-- How often each store sold each product.
INSERT OVERWRITE DIRECTORY '$output' USING parquet
SELECT store_code, product AS label, count(*) AS n
FROM $input
GROUP BY store_code, product;
