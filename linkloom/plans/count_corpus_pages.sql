-- N of the rank rule: line ids whose line holds at least one character.
SELECT count(DISTINCT line_id) AS n_pages
FROM wiki_lines
WHERE line IS NOT NULL AND length(line) > 0
