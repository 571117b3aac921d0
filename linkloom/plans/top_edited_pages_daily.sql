-- The five most edited titles per UTC day of edit time, valid edits once each.
WITH e AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, line FROM page_edits
), valid AS (
    SELECT * FROM e
    WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
), counts AS (
    SELECT CAST(edit_ts AS DATE) AS day, title, count(*) AS edits FROM valid GROUP BY 1, 2
), ordered AS (
    SELECT day, title, edits,
           row_number() OVER (PARTITION BY day ORDER BY edits DESC, title ASC) AS position
    FROM counts
)
SELECT day, CAST(position AS INTEGER) AS position, title, edits FROM ordered WHERE position <= 5
