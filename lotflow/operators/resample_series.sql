-- Each dealer's factory dispatches as a gap-free month-end series.
-- include: monthly
SELECT dealer, period, idx, qty FROM series
