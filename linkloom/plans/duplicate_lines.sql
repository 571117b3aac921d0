-- Non-empty line values held by two or more line ids.
SELECT line, count(*) AS copies, list_sort(list(line_id)) AS line_ids, min(line_id) AS keep_id
FROM (SELECT DISTINCT line_id, line FROM wiki_lines WHERE line IS NOT NULL AND length(line) > 0)
GROUP BY line
HAVING count(*) >= 2
