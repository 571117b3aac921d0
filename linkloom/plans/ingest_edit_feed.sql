-- Valid edits once each, without the comment.
SELECT DISTINCT edit_id, title, action, edit_ts, arrived_ts, editor_id, line
FROM page_edits
WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
