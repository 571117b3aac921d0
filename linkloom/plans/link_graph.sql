-- One row per page line: its last title and its link targets in page order.
WITH l AS (SELECT DISTINCT line_id, line FROM wiki_lines),
t AS (
    SELECT line_id,
           regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)[-1] AS title,
           coalesce([replace(replace(x, '[[', ''), ']]', '') FOR x IN flatten(
               [regexp_extract_all(b, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]\]', 1)
                FOR b IN regexp_extract_all(line, '<text([^\n\r\x{85}\x{2028}\x{2029}]*?)</text>', 1)])], []) AS links
    FROM l
)
SELECT line_id, title, links FROM t WHERE title <> ''
