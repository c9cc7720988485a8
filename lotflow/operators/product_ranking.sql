-- Per retailer: top five and bottom five products by quantity.
-- include: products
SELECT retailer, list, rank, product, total_qty FROM ranking
