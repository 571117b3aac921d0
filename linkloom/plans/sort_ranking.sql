-- Stored pages from highest to lowest rank, ties by title, with their place.
WITH s AS (SELECT DISTINCT title, rank FROM saved_state)
SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title ASC) AS position FROM s
