-- Slots each page line divides its rank into: the place of its last non-empty link.
WITH l AS (SELECT DISTINCT line_id, line FROM wiki_lines),
t AS (
    SELECT line_id,
           regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)[-1] AS title,
           coalesce([replace(replace(x, '[[', ''), ']]', '') FOR x IN flatten(
               [regexp_extract_all(b, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]\]', 1)
                FOR b IN regexp_extract_all(line, '<text([^\n\r\x{85}\x{2028}\x{2029}]*?)</text>', 1)])], []) AS links
    FROM l
)
SELECT line_id, title,
       CAST(coalesce(list_max([CASE WHEN x <> '' THEN i ELSE 0 END FOR x, i IN links]), 0) AS BIGINT)
           AS out_degree
FROM t WHERE title <> ''
