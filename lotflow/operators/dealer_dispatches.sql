-- Every dealer shipment with a batch id.
SELECT line_no, batch_id, dealer, retailer, city, qty, event_date AS dispatch_date FROM dd WHERE batch_id IS NOT NULL
