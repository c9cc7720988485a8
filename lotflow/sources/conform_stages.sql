-- Every stage row, conformed.
SELECT stage, stage_no, line_no, batch_id, dealer, retailer, city, product, category, event_date, qty, stock
FROM ev
