-- Per batch, shelf life from the longest keyword in its product text (list order breaks ties).
-- include: header
SELECT batch_id, matched_keyword, shelf_life_days FROM shelf_days
