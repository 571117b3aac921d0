-- Valid edits, titles, named editors and deletes per UTC hour of edit time.
WITH v AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, editor_id, line FROM page_edits
    WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
)
SELECT date_trunc('hour', edit_ts) AS window_start,
       date_trunc('hour', edit_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS edits,
       count(DISTINCT title) AS pages,
       count(DISTINCT editor_id) AS editors,
       CAST(sum(CASE WHEN action = 'delete' THEN 1 ELSE 0 END) AS BIGINT) AS deletes
FROM v
GROUP BY 1, 2
