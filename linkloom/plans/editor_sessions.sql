-- Sessions of each named editor's valid edits, split by pauses of 30 minutes or more.
WITH v AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, editor_id, line FROM page_edits
    WHERE editor_id IS NOT NULL
      AND action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
), g AS (
    SELECT *, CASE WHEN lag(edit_ts) OVER (PARTITION BY editor_id ORDER BY edit_ts) IS NULL
                     OR edit_ts - lag(edit_ts) OVER (PARTITION BY editor_id ORDER BY edit_ts)
                        >= INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM v
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY editor_id ORDER BY edit_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM g
)
SELECT editor_id, min(edit_ts) AS session_start, max(edit_ts) AS session_end,
       count(*) AS edits, count(DISTINCT title) AS pages
FROM s
GROUP BY editor_id, session
