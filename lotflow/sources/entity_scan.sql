-- Every conformed row that touches one retailer.
SELECT stage, stage_no, line_no, batch_id, dealer, retailer, city, product, category, event_date, qty, stock
FROM ev
WHERE retailer = 'Meridian Hypermart Central'
