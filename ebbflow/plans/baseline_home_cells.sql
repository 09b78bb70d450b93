-- Baseline home cell of each device.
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
),
rings AS (SELECT buffer_id AS pid, unnest(rings) AS ring FROM road_buffers),
edges AS (
  SELECT pid, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
  FROM rings, LATERAL (SELECT unnest(range(1, len(ring))) AS i)
),
pairs AS (
  SELECT s.ad_id, s.ts, e.pid,
         sum(CASE WHEN (e.y1 > s.lat) <> (e.y2 > s.lat)
                   AND s.lon < e.x1 + (s.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (s.lat - e.y1) - (e.y2 - e.y1) * (s.lon - e.x1) = 0
                 AND s.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS touch
  FROM study s JOIN edges e ON s.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY s.ad_id, s.ts, e.pid
),
inside AS (SELECT DISTINCT ad_id, ts FROM pairs WHERE crossings % 2 = 1 AND NOT touch),
flags AS (
  SELECT s.*, i.ad_id IS NOT NULL AS highway
  FROM study s LEFT JOIN inside i ON s.ad_id = i.ad_id AND s.ts = i.ts
),
nights AS (
  SELECT * FROM (
    SELECT ad_id, ts, CAST(ts - INTERVAL 12 HOUR AS DATE) AS night,
           CAST(round_even(lon * 100, 0) / 100 AS VARCHAR) || ',' || CAST(round_even(lat * 100, 0) / 100 AS VARCHAR) AS cell_id,
           activity,
           CASE WHEN CAST(ts - INTERVAL 12 HOUR AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2017-08-16' THEN 'baseline'
                WHEN CAST(ts - INTERVAL 12 HOUR AS DATE) BETWEEN DATE '2017-08-17' AND DATE '2017-09-30' THEN 'later' END AS period
    FROM flags
    WHERE NOT highway AND (hour(ts - INTERVAL 5 HOUR) >= 20 OR hour(ts - INTERVAL 5 HOUR) < 7)
  ) WHERE period IS NOT NULL
),
base_counts AS (
  SELECT ad_id, cell_id, count(*) AS count, CAST(sum(activity) AS BIGINT) AS activity
  FROM nights WHERE period = 'baseline' GROUP BY ad_id, cell_id
),
baseline AS (
  SELECT ad_id, CASE WHEN count = 1 AND activity = 1 THEN NULL ELSE cell_id END AS cell_id, count, activity
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY count DESC, activity DESC, cell_id) AS rn
        FROM base_counts) WHERE rn = 1
)
SELECT ad_id, cell_id, count, activity FROM baseline
