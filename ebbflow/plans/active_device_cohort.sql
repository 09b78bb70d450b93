-- Study-area devices spanning the event and above the exact 75th percentile of activity.
WITH fixes AS (
  SELECT ts, CAST(ts AS DATE) AS date, ad_id, CAST(sign(sum(CAST(longitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(longitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(longitude) * 1000000) // (2 * count(longitude) * 1000000)) AS DOUBLE) / 1000000 AS lon, CAST(sign(sum(CAST(latitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(latitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(latitude) * 1000000) // (2 * count(latitude) * 1000000)) AS DOUBLE) / 1000000 AS lat,
         count(id) AS activity, min(country_code) AS country, min(device_make) AS make
  FROM (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ts, upper(ad_id) AS ad_id,
               longitude, latitude, id, country_code, device_make
        FROM pings WHERE "timestamp" IS NOT NULL) t
  GROUP BY ts, ad_id
),
study AS (
  SELECT * FROM fixes
  WHERE lon BETWEEN -96.0266 AND -94.8285 AND lat BETWEEN 29.4492 AND 30.2409
    AND date BETWEEN DATE '2017-08-01' AND DATE '2017-09-30'
    AND ad_id IS NOT NULL AND lower(ad_id) <> '00000000-0000-0000-0000-000000000000'
)
, summary AS (
  SELECT ad_id, count(*) AS active, min(ts) AS first, max(ts) AS last FROM fixes WHERE ad_id IS NOT NULL GROUP BY ad_id
),
cand AS (
  SELECT * FROM summary
  WHERE ad_id IN (SELECT ad_id FROM study)
    AND first <= TIMESTAMP '2017-08-21 00:00:00' AND last >= TIMESTAMP '2017-08-31 00:00:00'
),
thr AS (SELECT quantile_cont(active, 0.75) AS threshold FROM cand)
SELECT ad_id, active, first, last, CAST(threshold AS DOUBLE) AS threshold FROM cand, thr WHERE active > threshold
