-- Per retailer receipt: days since the last shipment of the batch to that retailer, graded.
-- include: transits
SELECT * FROM rt
