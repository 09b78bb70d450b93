-- Per device over all fixes: fixes, first and last time, mean position.
WITH fixes AS (
  SELECT ts, CAST(ts AS DATE) AS date, ad_id, CAST(sign(sum(CAST(longitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(longitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(longitude) * 1000000) // (2 * count(longitude) * 1000000)) AS DOUBLE) / 1000000 AS lon, CAST(sign(sum(CAST(latitude AS DECIMAL(24, 12)))) * ((abs(CAST(sum(CAST(latitude AS DECIMAL(24, 12))) * 1000000000000 AS HUGEINT)) * 2 + count(latitude) * 1000000) // (2 * count(latitude) * 1000000)) AS DOUBLE) / 1000000 AS lat,
         count(id) AS activity, min(country_code) AS country, min(device_make) AS make
  FROM (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ts, upper(ad_id) AS ad_id,
               longitude, latitude, id, country_code, device_make
        FROM pings WHERE "timestamp" IS NOT NULL) t
  GROUP BY ts, ad_id
)
SELECT ad_id, count(*) AS active, min(ts) AS first, max(ts) AS last, avg(lon) AS lon, avg(lat) AS lat
FROM fixes WHERE ad_id IS NOT NULL GROUP BY ad_id
