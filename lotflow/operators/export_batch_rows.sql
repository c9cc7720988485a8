-- Every stage row of the batches whose first manufacturing row is 'Full Cream Milk', dates as text.
-- include: header
SELECT stage, line_no, batch_id, dealer, retailer, city, product, category, strftime(event_date, '%Y-%m-%d') AS event_date, qty, stock
FROM ev WHERE batch_id IN (SELECT batch_id FROM hdr WHERE product = 'Full Cream Milk')
