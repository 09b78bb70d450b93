-- Distinct (device, position, hour, day) tuples per bin of each UTC day-and-hour slice.
WITH p AS (
  SELECT DISTINCT app_id, lower(ad_id) AS ad_id, id_type, country_code, device_make, device_model,
         device_os, device_os_version, latitude, longitude, "timestamp", ip_address, horizontal_acc,
         vertical_acc, foreground
  FROM pings
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2017-08-20' AND DATE '2017-09-02'
    AND ad_id IS NOT NULL AND lower(ad_id) <> '00000000-0000-0000-0000-000000000000'
),
s AS (
  SELECT DISTINCT ad_id, latitude, longitude,
         CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
         CAST(dayofmonth(timezone('UTC', "timestamp")) AS INTEGER) AS day
  FROM p WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
e AS (
  SELECT day, hour, min(longitude) x0, max(longitude) x1, min(latitude) y0, max(latitude) y1
  FROM s GROUP BY day, hour
)
SELECT day, hour,
       CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((longitude - x0) / (x1 - x0) * 200), 199) END AS INTEGER) AS bin_x,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((latitude - y0) / (y1 - y0) * 120), 119) END AS INTEGER) AS bin_y,
       count(*) AS users
FROM s JOIN e USING (day, hour)
GROUP BY ALL
