-- Lines that are not pages, with the first reason that applies.
WITH l AS (SELECT DISTINCT line_id, source_file, byte_offset, line FROM wiki_lines),
r AS (
    SELECT line_id, source_file, byte_offset,
           CASE
               WHEN line IS NULL THEN 'null'
               WHEN line = '' THEN 'empty'
               WHEN regexp_full_match(line, '[ \t]+') THEN 'blank'
               WHEN len(regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)) = 0 THEN 'no_title'
               WHEN regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)[-1] = '' THEN 'empty_title'
           END AS reason
    FROM l
)
SELECT * FROM r WHERE reason IS NOT NULL
