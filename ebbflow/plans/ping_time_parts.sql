-- Local time parts and rounded times of each exploration ping.
WITH p AS (
  SELECT DISTINCT app_id, lower(ad_id) AS ad_id, id_type, country_code, device_make, device_model,
         device_os, device_os_version, latitude, longitude, "timestamp", ip_address, horizontal_acc,
         vertical_acc, foreground
  FROM pings
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2017-08-20' AND DATE '2017-09-02'
    AND ad_id IS NOT NULL AND lower(ad_id) <> '00000000-0000-0000-0000-000000000000'
),
l AS (SELECT ad_id, "timestamp", timezone('US/Central', "timestamp") AS local FROM p)
SELECT ad_id, timezone('UTC', "timestamp") AS "timestamp", local, CAST(local AS DATE) AS date,
       CAST(dayofmonth(local) AS INTEGER) AS day, CAST(hour(local) AS INTEGER) AS hour,
       CAST(minute(local) AS INTEGER) AS minute, CAST(isodow(local) - 1 AS INTEGER) AS weekday,
       hour(local) * 12 + minute(local) / 5.0 AS slot,
       make_timestamp(CAST(round_even(epoch_us("timestamp") / 3600000000.0, 0) * 3600000000 AS BIGINT)) AS hour_rounded,
       make_timestamp(CAST(round_even(epoch_us("timestamp") / 60000000.0, 0) * 60000000 AS BIGINT)) AS minute_rounded
FROM l
