-- Per UTC day: readings, readings that arrived after one taken an hour or more later, largest lag.
WITH r AS (
  SELECT ingest_seq, ts_utc,
    max(ts_utc) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM meter_readings
)
SELECT CAST(ts_utc AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE prev_max >= ts_utc + INTERVAL 1 HOUR) AS late,
  max(CASE WHEN prev_max >= ts_utc + INTERVAL 1 HOUR THEN date_diff('second', ts_utc, prev_max) END) AS max_lag_seconds
FROM r GROUP BY 1
