-- Damaged homes per household by ZIP code for disaster 4332 in Harris County.
WITH hh AS (
  SELECT CAST(TRY_CAST(trim(geo_id2) AS BIGINT) AS INTEGER) AS zipcode,
         max(CASE WHEN regexp_matches(trim(hc01_est_vc01), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(hc01_est_vc01) AS BIGINT) END) AS households
  FROM acs_households WHERE geo_id <> 'Id' AND starts_with(geo_id, '8600000US')
  GROUP BY 1
),
o AS (
  SELECT zip_code AS zipcode, coalesce(sum(total_inspected), 0) - coalesce(sum(no_fema_inspected_damage), 0) AS damaged_o
  FROM aid_owners WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY 1
),
r AS (
  SELECT zip_code AS zipcode, coalesce(sum(total_inspected), 0) - coalesce(sum(inspected_with_no_damage), 0) AS damaged_r
  FROM aid_renters WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY 1
),
b AS (
  SELECT coalesce(o.zipcode, r.zipcode) AS zipcode, CAST(coalesce(damaged_o, 0) AS BIGINT) AS damaged_o,
         CAST(coalesce(damaged_r, 0) AS BIGINT) AS damaged_r
  FROM o FULL OUTER JOIN r ON o.zipcode = r.zipcode
)
SELECT b.zipcode, damaged_o, damaged_r, damaged_o + damaged_r AS damaged, households,
       CASE WHEN households <> 0 THEN (damaged_o + damaged_r) / households END AS damage_per_hh
FROM b JOIN hh ON b.zipcode = hh.zipcode
WHERE households IS NOT NULL
