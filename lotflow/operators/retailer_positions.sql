-- Per (batch with receipts, retailer in its receipts or stock): totals received and in stock.
-- include: facts
-- include: retail
SELECT batch_id, retailer, received, stock FROM rp
