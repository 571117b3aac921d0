-- Per title its latest valid edit (edit time, then edit id) unless that is a delete.
WITH v AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, line FROM page_edits
    WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
), o AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY edit_ts DESC, edit_id DESC) AS r,
           count(*) OVER (PARTITION BY title) AS edits
    FROM v
)
SELECT title, edit_id, edit_ts, line, edits FROM o WHERE r = 1 AND action <> 'delete'
