-- Exploration extract: two event weeks, lower-cased ids, anonymous removed, repeats dropped.
SELECT DISTINCT app_id, lower(ad_id) AS ad_id, id_type, country_code, device_make, device_model,
       device_os, device_os_version, latitude, longitude, "timestamp", ip_address, horizontal_acc,
       vertical_acc, foreground
FROM pings
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2017-08-20' AND DATE '2017-09-02'
  AND ad_id IS NOT NULL AND lower(ad_id) <> '00000000-0000-0000-0000-000000000000'
