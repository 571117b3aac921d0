-- Per UTC day of edit time: edits, edits arriving over an hour late, the
-- largest delay in whole seconds and the late share (all actions count).
WITH e AS (
    SELECT DISTINCT edit_id, edit_ts, arrived_ts FROM page_edits
), d AS (
    SELECT CAST(edit_ts AS DATE) AS day,
           epoch_us(arrived_ts) - epoch_us(edit_ts) AS delay_us
    FROM e
)
SELECT day,
       count(*) AS edits,
       sum(CASE WHEN delay_us > 3600000000 THEN 1 ELSE 0 END) AS late,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds,
       sum(CASE WHEN delay_us > 3600000000 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM d
GROUP BY day
