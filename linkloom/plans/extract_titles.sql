-- Each line's last title, leaving out lines without a non-empty one.  The
-- character class stands for Java's ".", which stops at line terminators.
WITH l AS (SELECT DISTINCT line_id, line FROM wiki_lines),
t AS (
    SELECT line_id, regexp_extract_all(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1)[-1] AS title FROM l
)
SELECT line_id, title FROM t WHERE title <> ''
