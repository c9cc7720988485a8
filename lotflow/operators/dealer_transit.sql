-- Per dealer receipt: days since the last dispatch of the batch to that dealer, graded.
-- include: transits
SELECT * FROM dt
