-- Stock rows with batch ids: own ids as is, linkless rows once per batch whose first receipt matches.
-- include: first_receipts
SELECT line_no, batch_id, linked, CAST(candidates AS INTEGER) AS candidates FROM linked_rs
