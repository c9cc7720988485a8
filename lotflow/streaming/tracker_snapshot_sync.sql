-- One reading per position of each tracker export.
-- include: exports
SELECT * FROM exports
