-- Defect counts of the raw feed per ingestion day.
WITH flagged AS (
  SELECT ingest_date,
         id IS NULL AS null_id,
         ad_id IS NULL OR lower(ad_id) = '00000000-0000-0000-0000-000000000000' AS bad_device,
         "timestamp" IS NULL AS null_time,
         coalesce(latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
                  OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180, TRUE) AS bad_position,
         "timestamp" IS NOT NULL
           AND ingest_date - CAST(timezone('UTC', "timestamp") AS DATE) >= 2 AS late
  FROM pings
),
copies AS (
  SELECT ingest_date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
  FROM (SELECT *, count(*) AS n FROM pings GROUP BY ALL) g
  GROUP BY ingest_date
)
SELECT c.ingest_date, c.rows, c.duplicate_rows,
       count(*) FILTER (WHERE null_id) AS null_id,
       count(*) FILTER (WHERE bad_device) AS bad_device,
       count(*) FILTER (WHERE null_time) AS null_time,
       count(*) FILTER (WHERE bad_position) AS bad_position,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE null_id OR bad_device OR null_time OR bad_position) AS bad_rows
FROM flagged f JOIN copies c USING (ingest_date)
GROUP BY c.ingest_date, c.rows, c.duplicate_rows
