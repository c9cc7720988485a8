-- Per retailer: the largest product (lower name on ties) and its whole-percent share.
-- include: products
SELECT retailer, arg_min(product, d) AS top_product, arg_min(total_qty, d) AS top_qty,
  CAST(CASE WHEN sum(total_qty) <> 0 THEN trunc(arg_min(total_qty, d) / sum(total_qty) * 100) END AS INTEGER) AS share_pct
FROM ranked GROUP BY retailer
