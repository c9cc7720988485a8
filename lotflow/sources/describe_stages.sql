-- Per stage: display name, raw columns and the first five rows by line number as text.
, d AS (
  SELECT 'factory_manufacturing' AS stage, 'Factory Manufacturing' AS display_name,
    ['line_no', 'batch_id', 'fm_product_name', 'fm_product_category', 'fm_location', 'fm_manufacturing_date', 'fm_manufacturing_quantity'] AS columns,
    line_no, [CAST(line_no AS VARCHAR), batch_id, fm_product_name, fm_product_category, fm_location, fm_manufacturing_date, fm_manufacturing_quantity] AS vals
  FROM factory_manufacturing
  UNION ALL SELECT 'factory_dispatch', 'Factory Dispatch',
    ['line_no', 'batch_id', 'fd_dealer_name', 'fd_city', 'fd_factory_dispatch_date', 'fd_dispatch_quantity', 'fd_category'],
    line_no, [CAST(line_no AS VARCHAR), batch_id, fd_dealer_name, fd_city, fd_factory_dispatch_date, fd_dispatch_quantity, fd_category] FROM factory_dispatch
  UNION ALL SELECT 'dealer_receipt', 'Dealer Receipt',
    ['line_no', 'batch_id', 'dr_dealer_name', 'dr_city', 'dr_receipt_date', 'dr_received_quantity'],
    line_no, [CAST(line_no AS VARCHAR), batch_id, dr_dealer_name, dr_city, dr_receipt_date, dr_received_quantity] FROM dealer_receipt
  UNION ALL SELECT 'dealer_dispatch', 'Dealer Dispatch',
    ['line_no', 'batch_id', 'dd_dealer_name', 'dd_retailer_name', 'dd_city', 'dd_dispatch_date', 'dd_dispatch_quantity'],
    line_no, [CAST(line_no AS VARCHAR), batch_id, dd_dealer_name, dd_retailer_name, dd_city, dd_dispatch_date, dd_dispatch_quantity] FROM dealer_dispatch
  UNION ALL SELECT 'retailer_receipt', 'Retailer Receipt',
    ['line_no', 'batch_id', 'rr_retailer_name', 'rr_city', 'rr_receipt_date', 'rr_received_quantity'],
    line_no, [CAST(line_no AS VARCHAR), batch_id, rr_retailer_name, rr_city, rr_receipt_date, rr_received_quantity] FROM retailer_receipt
  UNION ALL SELECT 'retailer_stock', 'Retailer Stock',
    ['line_no', 'batch_id', 'rs_retailer_name', 'rs_city', 'rs_stock', 'rs_stock_as_on_date', 'rs_received_quantity'],
    line_no, [CAST(line_no AS VARCHAR), batch_id, rs_retailer_name, rs_city, rs_stock, rs_stock_as_on_date, rs_received_quantity] FROM retailer_stock
)
, r AS (SELECT *, row_number() OVER (PARTITION BY stage ORDER BY line_no) AS rk FROM d)
SELECT stage, display_name, CAST(len(columns) AS INTEGER) AS column_count, columns, CAST(rk AS INTEGER) AS rank, line_no, vals AS "values"
FROM r WHERE rk <= 5
