, hdr AS (
  SELECT batch_id, line_no, product, category, city AS location, event_date AS mfg_date, qty AS mfg_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS rn FROM fm WHERE batch_id IS NOT NULL)
  WHERE rn = 1
)
, shelf AS (
  SELECT batch_id,
    CASE WHEN txt LIKE '%toothpaste%' THEN 'toothpaste' WHEN txt LIKE '%chocolate%' THEN 'chocolate'
         WHEN txt LIKE '%detergent%' THEN 'detergent' WHEN txt LIKE '%biscuit%' THEN 'biscuit'
         WHEN txt LIKE '%shampoo%' THEN 'shampoo' WHEN txt LIKE '%cream%' THEN 'cream'
         WHEN txt LIKE '%soap%' THEN 'soap' WHEN txt LIKE '%milk%' THEN 'milk'
         WHEN txt LIKE '%oil%' THEN 'oil' END AS matched_keyword
  FROM (SELECT batch_id, lower(coalesce(product, 'nan') || ' ' || coalesce(category, 'nan')) AS txt FROM hdr)
)
, shelf_days AS (
  SELECT batch_id, matched_keyword,
    CASE matched_keyword WHEN 'biscuit' THEN 180 WHEN 'chocolate' THEN 270 WHEN 'soap' THEN 730
      WHEN 'toothpaste' THEN 730 WHEN 'oil' THEN 365 WHEN 'milk' THEN 2 WHEN 'cream' THEN 14
      WHEN 'shampoo' THEN 1095 WHEN 'detergent' THEN 1095 ELSE 180 END AS shelf_life_days
  FROM shelf
)
