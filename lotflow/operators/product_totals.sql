-- Quantity each retailer received of each product (receipts x manufacturing rows of their batch).
-- include: products
SELECT retailer, product, total_qty FROM totals
