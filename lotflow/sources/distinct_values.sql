-- Page 2 (50 per page) of the distinct raw retailer names of the stock table, in code-point order.
, v AS (SELECT DISTINCT rs_retailer_name AS value FROM retailer_stock WHERE rs_retailer_name IS NOT NULL)
, p AS (SELECT row_number() OVER (ORDER BY value COLLATE "binary") AS position, value FROM v)
SELECT position, value FROM p WHERE position BETWEEN 51 AND 100
