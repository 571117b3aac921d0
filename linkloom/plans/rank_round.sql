-- One rank round over a stored state: new rank, links unchanged, one more round done.
WITH s AS (
    SELECT DISTINCT title, rank, coalesce(links, []::VARCHAR[]) AS links, rounds_done
    FROM saved_state
), slots AS (
    SELECT title, rank, unnest(links) AS dst, generate_subscripts(links, 1) AS position FROM s
), degree AS (
    SELECT title, max(CASE WHEN dst <> '' THEN position ELSE 0 END) AS out_degree
    FROM slots GROUP BY title
), incoming AS (
    SELECT dst, sum(rank / out_degree) AS received
    FROM slots JOIN degree USING (title) WHERE dst <> '' GROUP BY dst
)
SELECT s.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.received, 0) AS rank,
       s.links, CAST(s.rounds_done + 1 AS INTEGER) AS rounds_done
FROM s LEFT JOIN incoming i ON i.dst = s.title
