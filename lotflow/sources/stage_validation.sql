-- Per stage table: rows, null keys, bad and null dates, zeroed quantities, repeated rows, padded keys.
, raw AS (
  SELECT 'factory_manufacturing' AS stage, batch_id, fm_manufacturing_date AS d, fm_manufacturing_quantity AS q,
         hash(batch_id, fm_product_name, fm_product_category, fm_location, fm_manufacturing_date, fm_manufacturing_quantity) AS h,
         [batch_id, fm_product_name, fm_product_category, fm_location, fm_manufacturing_date, fm_manufacturing_quantity] AS r
  FROM factory_manufacturing
  UNION ALL SELECT 'factory_dispatch', batch_id, fd_factory_dispatch_date, fd_dispatch_quantity, 0,
         [batch_id, fd_dealer_name, fd_city, fd_factory_dispatch_date, fd_dispatch_quantity, fd_category] FROM factory_dispatch
  UNION ALL SELECT 'dealer_receipt', batch_id, dr_receipt_date, dr_received_quantity, 0,
         [batch_id, dr_dealer_name, dr_city, dr_receipt_date, dr_received_quantity] FROM dealer_receipt
  UNION ALL SELECT 'dealer_dispatch', batch_id, dd_dispatch_date, dd_dispatch_quantity, 0,
         [batch_id, dd_dealer_name, dd_retailer_name, dd_city, dd_dispatch_date, dd_dispatch_quantity] FROM dealer_dispatch
  UNION ALL SELECT 'retailer_receipt', batch_id, rr_receipt_date, rr_received_quantity, 0,
         [batch_id, rr_retailer_name, rr_city, rr_receipt_date, rr_received_quantity] FROM retailer_receipt
  UNION ALL SELECT 'retailer_stock', batch_id, rs_stock_as_on_date, rs_received_quantity, 0,
         [batch_id, rs_retailer_name, rs_city, rs_stock, rs_stock_as_on_date, rs_received_quantity] FROM retailer_stock
)
, t AS (
  SELECT stage, r, batch_id,
    regexp_replace(d, '^[ \t]+|[ \t]+$', '', 'g') AS dt,
    regexp_replace(q, '^\s+|\s+$', '', 'g') AS qt
  FROM raw
)
, c AS (
  SELECT *,
    CASE WHEN regexp_matches(dt, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(dt, '%d-%m-%Y') AS DATE)
         WHEN regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(dt, '%d/%m/%Y') AS DATE)
         WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS cd
  FROM t
)
SELECT stage, count(*) AS rows,
  count(*) FILTER (WHERE nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') IS NULL) AS null_batch_ids,
  count(*) FILTER (WHERE dt IS NOT NULL AND dt <> '' AND cd IS NULL) AS bad_dates,
  count(*) FILTER (WHERE cd IS NULL) AS null_dates,
  count(*) FILTER (WHERE qt IS NOT NULL AND qt <> '' AND lower(qt) <> 'nan'
                   AND NOT regexp_matches(qt, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) AS zeroed_quantities,
  count(*) - count(DISTINCT r) AS repeated_rows,
  count(*) FILTER (WHERE batch_id IS NOT NULL AND batch_id <> regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g')) AS padded_keys
FROM c GROUP BY stage
