-- Each retailer receipt with each manufacturing row of its batch.
SELECT r.line_no AS rr_line_no, m.line_no AS fm_line_no, r.batch_id, r.retailer, m.product,
       r.event_date AS receipt_date, r.qty
FROM rr r JOIN fm m ON r.batch_id = m.batch_id
