-- One row per line id whose line is neither NULL nor empty; no trimming.
SELECT DISTINCT line_id, line
FROM wiki_lines
WHERE line IS NOT NULL AND length(line) > 0
