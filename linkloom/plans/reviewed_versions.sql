-- Each review with the latest valid edit of its title at that time, and the number of later ones.
WITH v AS (
    SELECT DISTINCT edit_id, title, action, edit_ts, line FROM page_edits
    WHERE action IN ('create', 'edit', 'delete') AND (line IS NOT NULL OR action = 'delete')
), r AS (
    SELECT row_number() OVER () AS review, title, is_spam, reviewed_ts FROM page_reviews
)
SELECT any_value(r.title) AS title, any_value(is_spam) AS is_spam,
       any_value(reviewed_ts) AS reviewed_ts,
       max_by(edit_id, (edit_ts, edit_id)) FILTER (edit_ts <= reviewed_ts) AS edit_id,
       max(edit_ts) FILTER (edit_ts <= reviewed_ts) AS edit_ts,
       count(*) FILTER (edit_ts > reviewed_ts) AS edits_since
FROM r LEFT JOIN v ON v.title = r.title
GROUP BY review
