-- Total share and number of link occurrences per non-empty target.
WITH s AS (
    SELECT DISTINCT title, rank, coalesce(links, []::VARCHAR[]) AS links FROM saved_state
), slots AS (
    SELECT title, rank, unnest(links) AS dst, generate_subscripts(links, 1) AS position FROM s
), degree AS (
    SELECT title, max(CASE WHEN dst <> '' THEN position ELSE 0 END) AS out_degree
    FROM slots GROUP BY title
)
SELECT dst, sum(rank / out_degree) AS incoming, count(*) AS links
FROM slots JOIN degree USING (title)
WHERE dst <> ''
GROUP BY dst
