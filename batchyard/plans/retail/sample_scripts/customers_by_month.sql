-- How many different customers each store served in each month.
CREATE TEMPORARY VIEW visits AS
SELECT store_code, left(cast(sold_at AS string), 7) AS month, first_name, last_name
FROM $input;

INSERT OVERWRITE DIRECTORY '$output' USING parquet
SELECT store_code, month AS label, count(DISTINCT first_name, last_name) AS n
FROM visits
GROUP BY store_code, month;
