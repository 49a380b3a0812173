-- The thirty dates that validation and backfill cover.
SELECT DATE '2024-10-09' + n::INT AS date FROM range(30) AS offsets(n)
