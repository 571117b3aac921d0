-- Line ids per distinct non-empty line value.
SELECT line, count(*) AS occurrences
FROM (SELECT DISTINCT line_id, line FROM wiki_lines WHERE line IS NOT NULL AND length(line) > 0)
GROUP BY line
