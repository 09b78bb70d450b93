-- ZIP damage rates times tract households, one row per crosswalk row.
WITH hh AS (
  SELECT starts_with(geo_id, '8600000US') AS is_zip, TRY_CAST(trim(geo_id2) AS BIGINT) AS id,
         CASE WHEN regexp_matches(trim(hc01_est_vc01), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(hc01_est_vc01) AS BIGINT) END AS households
  FROM acs_households WHERE geo_id <> 'Id' AND (starts_with(geo_id, '8600000US') OR starts_with(geo_id, '1400000US'))
),
o AS (
  SELECT zip_code AS zipcode, coalesce(sum(total_inspected), 0) - coalesce(sum(no_fema_inspected_damage), 0) AS damaged_o
  FROM aid_owners WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY 1
),
r AS (
  SELECT zip_code AS zipcode, coalesce(sum(total_inspected), 0) - coalesce(sum(inspected_with_no_damage), 0) AS damaged_r
  FROM aid_renters WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY 1
),
z AS (
  SELECT coalesce(o.zipcode, r.zipcode) AS zipcode, coalesce(damaged_o, 0) + coalesce(damaged_r, 0) AS damaged
  FROM o FULL OUTER JOIN r ON o.zipcode = r.zipcode
),
rate AS (
  SELECT z.zipcode, CASE WHEN households <> 0 THEN damaged / households END AS damage_per_hh
  FROM z JOIN (SELECT CAST(id AS INTEGER) AS zipcode, max(households) AS households FROM hh WHERE is_zip GROUP BY 1) h
    ON z.zipcode = h.zipcode
  WHERE households IS NOT NULL
),
th AS (SELECT id, max(households) AS households FROM hh WHERE NOT is_zip GROUP BY id)
SELECT t.tract, t.zipcode,
       '14000US48201' || CASE WHEN length(CAST(t.tract AS VARCHAR)) >= 6 THEN CAST(t.tract AS VARCHAR)
                              ELSE lpad(CAST(t.tract AS VARCHAR), 6, '0') END AS geoid_data,
       rate.damage_per_hh, th.households, rate.damage_per_hh * th.households AS damage_ct
FROM tract_zip t
LEFT JOIN rate ON t.zipcode = rate.zipcode
LEFT JOIN th ON th.id = 48201000000 + t.tract
