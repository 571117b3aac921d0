-- Link occurrences and distinct linking titles pointing at every title.
WITH l AS (SELECT DISTINCT line_id, line FROM wiki_lines),
t AS (
    SELECT line_id,
           regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)[-1] AS title,
           coalesce([replace(replace(x, '[[', ''), ']]', '') FOR x IN flatten(
               [regexp_extract_all(b, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]\]', 1)
                FOR b IN regexp_extract_all(line, '<text([^\n\r\x{85}\x{2028}\x{2029}]*?)</text>', 1)])], []) AS links
    FROM l
),
graph AS (SELECT * FROM t WHERE title <> ''),
pages AS (SELECT title, max(links) AS links, count(*) AS line_count FROM graph GROUP BY title),
slots AS (
    SELECT title AS src, unnest(links) AS dst, generate_subscripts(links, 1) AS position
    FROM pages
),
kept AS (SELECT src, dst FROM slots WHERE dst <> '')
SELECT p.title,
       CAST(count(k.src) AS BIGINT) AS in_links,
       CAST(count(DISTINCT k.src) AS BIGINT) AS linking_pages
FROM pages p LEFT JOIN kept k ON k.dst = p.title
GROUP BY p.title
