-- Conformed stage rows in DuckDB: keys trimmed of spaces and tabs (empty -> NULL), day-first or
-- ISO dates (anything else -> NULL), quantities as numbers (NULL/empty/nan -> NULL, other text -> 0).
-- Queries continue this WITH list with ', name AS (...)' or a final SELECT.
WITH
fm AS (
  SELECT
    'factory_manufacturing' AS stage,
    1 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    CAST(NULL AS VARCHAR) AS dealer,
    CAST(NULL AS VARCHAR) AS retailer,
    nullif(regexp_replace(fm_location, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(fm_product_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS product,
    nullif(regexp_replace(fm_product_category, '^[ \t]+|[ \t]+$', '', 'g'), '') AS category,
    CASE WHEN regexp_matches(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(fm_manufacturing_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN fm_manufacturing_quantity IS NULL OR regexp_replace(fm_manufacturing_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(fm_manufacturing_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(fm_manufacturing_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(fm_manufacturing_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CAST(NULL AS DOUBLE) AS stock,
    regexp_replace(fm_manufacturing_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM factory_manufacturing
),
fd AS (
  SELECT
    'factory_dispatch' AS stage,
    2 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    nullif(regexp_replace(fd_dealer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS dealer,
    CAST(NULL AS VARCHAR) AS retailer,
    nullif(regexp_replace(fd_city, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    CAST(NULL AS VARCHAR) AS product,
    nullif(regexp_replace(fd_category, '^[ \t]+|[ \t]+$', '', 'g'), '') AS category,
    CASE WHEN regexp_matches(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(fd_factory_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN fd_dispatch_quantity IS NULL OR regexp_replace(fd_dispatch_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(fd_dispatch_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(fd_dispatch_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(fd_dispatch_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CAST(NULL AS DOUBLE) AS stock,
    regexp_replace(fd_dispatch_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM factory_dispatch
),
dr AS (
  SELECT
    'dealer_receipt' AS stage,
    3 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    nullif(regexp_replace(dr_dealer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS dealer,
    CAST(NULL AS VARCHAR) AS retailer,
    nullif(regexp_replace(dr_city, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    CAST(NULL AS VARCHAR) AS product,
    CAST(NULL AS VARCHAR) AS category,
    CASE WHEN regexp_matches(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(dr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN dr_received_quantity IS NULL OR regexp_replace(dr_received_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(dr_received_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(dr_received_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(dr_received_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CAST(NULL AS DOUBLE) AS stock,
    regexp_replace(dr_received_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM dealer_receipt
),
dd AS (
  SELECT
    'dealer_dispatch' AS stage,
    4 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    nullif(regexp_replace(dd_dealer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS dealer,
    nullif(regexp_replace(dd_retailer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS retailer,
    nullif(regexp_replace(dd_city, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    CAST(NULL AS VARCHAR) AS product,
    CAST(NULL AS VARCHAR) AS category,
    CASE WHEN regexp_matches(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(dd_dispatch_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN dd_dispatch_quantity IS NULL OR regexp_replace(dd_dispatch_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(dd_dispatch_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(dd_dispatch_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(dd_dispatch_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CAST(NULL AS DOUBLE) AS stock,
    regexp_replace(dd_dispatch_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM dealer_dispatch
),
rr AS (
  SELECT
    'retailer_receipt' AS stage,
    5 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    CAST(NULL AS VARCHAR) AS dealer,
    nullif(regexp_replace(rr_retailer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS retailer,
    nullif(regexp_replace(rr_city, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    CAST(NULL AS VARCHAR) AS product,
    CAST(NULL AS VARCHAR) AS category,
    CASE WHEN regexp_matches(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(rr_receipt_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN rr_received_quantity IS NULL OR regexp_replace(rr_received_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(rr_received_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(rr_received_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(rr_received_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CAST(NULL AS DOUBLE) AS stock,
    regexp_replace(rr_received_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM retailer_receipt
),
rs AS (
  SELECT
    'retailer_stock' AS stage,
    6 AS stage_no,
    line_no,
    nullif(regexp_replace(batch_id, '^[ \t]+|[ \t]+$', '', 'g'), '') AS batch_id,
    CAST(NULL AS VARCHAR) AS dealer,
    nullif(regexp_replace(rs_retailer_name, '^[ \t]+|[ \t]+$', '', 'g'), '') AS retailer,
    nullif(regexp_replace(rs_city, '^[ \t]+|[ \t]+$', '', 'g'), '') AS city,
    CAST(NULL AS VARCHAR) AS product,
    CAST(NULL AS VARCHAR) AS category,
    CASE WHEN regexp_matches(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_matches(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(rs_stock_as_on_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN rs_received_quantity IS NULL OR regexp_replace(rs_received_quantity, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(rs_received_quantity, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(rs_received_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(rs_received_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS qty,
    CASE WHEN rs_stock IS NULL OR regexp_replace(rs_stock, '^\s+|\s+$', '', 'g') = '' OR lower(regexp_replace(rs_stock, '^\s+|\s+$', '', 'g')) = 'nan' THEN NULL WHEN regexp_matches(regexp_replace(rs_stock, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(regexp_replace(rs_stock, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS stock,
    regexp_replace(rs_received_quantity, '^\s+|\s+$', '', 'g') AS qty_text
  FROM retailer_stock
),
ev AS (
  SELECT * FROM fm
  UNION ALL SELECT * FROM fd
  UNION ALL SELECT * FROM dr
  UNION ALL SELECT * FROM dd
  UNION ALL SELECT * FROM rr
  UNION ALL SELECT * FROM rs
)
