, alike AS (
  SELECT stage, stage_no, min(line_no) AS line_no, batch_id, dealer, retailer, city, product, category, event_date, qty, stock
  FROM ev GROUP BY ALL
)
