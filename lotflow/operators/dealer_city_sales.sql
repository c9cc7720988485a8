-- Quantity per (dealer, city); High Demand above 500 whole units.
SELECT dealer, city, coalesce(sum(qty), 0.0) AS total_sales,
  CASE WHEN trunc(coalesce(sum(qty), 0.0)) > 500 THEN 'High Demand' ELSE 'Standard' END AS performance
FROM dd WHERE dealer IS NOT NULL AND city IS NOT NULL GROUP BY dealer, city
