-- Every share a stored page sends along a non-empty link: rank / out-degree,
-- the out-degree being the 1-based place of the page's last non-empty link.
WITH s AS (
    SELECT DISTINCT title, rank, coalesce(links, []::VARCHAR[]) AS links FROM saved_state
), slots AS (
    SELECT title, rank, unnest(links) AS dst, generate_subscripts(links, 1) AS position FROM s
), degree AS (
    SELECT title, max(CASE WHEN dst <> '' THEN position ELSE 0 END) AS out_degree
    FROM slots GROUP BY title
)
SELECT slots.title AS src, CAST(position AS INTEGER) AS position, dst,
       rank / out_degree AS contribution
FROM slots JOIN degree USING (title)
WHERE dst <> ''
