-- Devices and fixes per grid cell and UTC date (exact; the job's estimate is exact for small counts).
WITH fixes AS (
  SELECT ts, CAST(ts AS DATE) AS date, ad_id, CAST(sign(sum(CAST(longitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(longitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(longitude) * 1000000) // (2 * count(longitude) * 1000000)) AS DOUBLE) / 1000000 AS lon, CAST(sign(sum(CAST(latitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(latitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(latitude) * 1000000) // (2 * count(latitude) * 1000000)) AS DOUBLE) / 1000000 AS lat,
         count(id) AS activity, min(country_code) AS country, min(device_make) AS make
  FROM (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ts, upper(ad_id) AS ad_id,
               longitude, latitude, id, country_code, device_make
        FROM pings WHERE "timestamp" IS NOT NULL) t
  GROUP BY ts, ad_id
)
SELECT CAST(round_even(lon * 100, 0) / 100 AS VARCHAR) || ',' || CAST(round_even(lat * 100, 0) / 100 AS VARCHAR) AS cell_id,
       date, count(DISTINCT ad_id) AS devices, count(*) AS fixes
FROM fixes
WHERE lon IS NOT NULL AND lat IS NOT NULL AND ad_id IS NOT NULL
  AND lower(ad_id) <> '00000000-0000-0000-0000-000000000000'
GROUP BY ALL
