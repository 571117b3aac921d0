-- Valid edits, their titles and editors by day, action and namespace, with all subtotals.
WITH v AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, editor_id, line FROM page_edits
    WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
), n AS (
    SELECT *, CAST(edit_ts AS DATE) AS day,
           CASE WHEN contains(title, ':') AND split_part(title, ':', 1) IN
                     ('Category', 'File', 'Template', 'Help', 'Portal', 'Project')
                THEN split_part(title, ':', 1) ELSE '' END AS namespace
    FROM v
)
SELECT day, action, namespace, count(*) AS edits, count(DISTINCT title) AS pages,
       count(DISTINCT editor_id) AS editors
FROM n
GROUP BY CUBE (day, action, namespace)
HAVING count(*) > 0
