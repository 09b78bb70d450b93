-- Low point of each eligible cell's trend in the impact window and the days until it is back within 10% of its pre-event level.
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
),
night_counts AS (
  SELECT n.ad_id, n.night, n.cell_id AS raw_cell, count(*) AS raw_count, CAST(sum(n.activity) AS BIGINT) AS activity,
         any_value(b.cell_id) AS baseline
  FROM nights n LEFT JOIN baseline b ON n.ad_id = b.ad_id
  WHERE n.night BETWEEN DATE '2017-08-01' AND DATE '2017-09-30'
  GROUP BY n.ad_id, n.night, n.cell_id
),
night_scored AS (
  SELECT *, raw_count + CASE WHEN raw_cell = baseline THEN 1 ELSE 0 END AS count,
         coalesce(raw_cell = baseline, FALSE) AS is_base
  FROM night_counts
),
nightly AS (
  SELECT ad_id, night, CASE WHEN count = 1 THEN NULL ELSE raw_cell END AS cell_id, count, activity, baseline
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, night
                                     ORDER BY count DESC, is_base DESC, (count = 1) ASC, raw_cell) AS rn
        FROM night_scored) WHERE rn = 1
),
cells AS (
  SELECT DISTINCT cell_id FROM (SELECT cell_id FROM baseline UNION ALL SELECT cell_id FROM nightly)
  WHERE cell_id IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2017-08-01', DATE '2017-09-29', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT cell_id, night AS date, count(*) AS residents FROM nightly
  WHERE cell_id IS NOT NULL AND night BETWEEN DATE '2017-08-01' AND DATE '2017-09-29' GROUP BY ALL
),
base_res AS (SELECT cell_id, count(*) AS baseline FROM baseline WHERE cell_id IS NOT NULL GROUP BY cell_id),
pre AS (
  SELECT cell_id, count(*) / 20.0 AS avg FROM nightly
  WHERE cell_id IS NOT NULL AND night BETWEEN DATE '2017-08-01' AND DATE '2017-08-20' GROUP BY cell_id
),
panel AS (
  SELECT c.cell_id, d.date, coalesce(y.residents, 0) AS residents, coalesce(b.baseline, 0) AS baseline,
         coalesce(p.avg, 0.0) AS avg
  FROM cells c CROSS JOIN days d
  LEFT JOIN daily y ON y.cell_id = c.cell_id AND y.date = d.date
  LEFT JOIN base_res b ON b.cell_id = c.cell_id
  LEFT JOIN pre p ON p.cell_id = c.cell_id
),
eligible AS (
  SELECT p.cell_id, p.avg, g.pct_res
  FROM (SELECT DISTINCT cell_id, avg FROM panel WHERE avg > 0) p
  JOIN (SELECT cell_id, max(pct_res) AS pct_res FROM grid_cells WHERE pct_res IS NOT NULL GROUP BY cell_id) g
    ON p.cell_id = g.cell_id
),
changes AS (
  SELECT p.cell_id, p.date, (p.residents - p.avg) / p.avg AS change
  FROM panel p SEMI JOIN eligible e ON p.cell_id = e.cell_id
),
trend AS (
  SELECT * FROM (
    SELECT cell_id, date, change,
           avg(change) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS trend
    FROM changes)
  WHERE date BETWEEN DATE '2017-08-04' AND DATE '2017-09-26'
)
, low AS (
  SELECT cell_id, trend AS depth, date AS depth_date FROM (
    SELECT cell_id, trend, date, row_number() OVER (PARTITION BY cell_id ORDER BY trend, date) AS rn
    FROM trend WHERE date BETWEEN DATE '2017-08-22' AND DATE '2017-09-05') WHERE rn = 1
),
rec AS (
  SELECT l.cell_id, min(t.date) AS recovery_date
  FROM low l JOIN trend t ON t.cell_id = l.cell_id AND t.date > l.depth_date AND t.trend >= -0.1 AND l.depth < -0.1
  GROUP BY l.cell_id
)
SELECT l.cell_id, l.depth, l.depth_date, r.recovery_date,
       CASE WHEN l.depth >= -0.1 THEN 0
            ELSE CAST(r.recovery_date - DATE '2017-08-22' AS INTEGER) END AS days_to_recover
FROM low l LEFT JOIN rec r ON l.cell_id = r.cell_id
