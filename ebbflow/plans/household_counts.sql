-- Typed household counts per ZIP code and tract; the label row is dropped.
SELECT CASE WHEN starts_with(geo_id, '8600000US') THEN 'zip' ELSE 'tract' END AS level,
       CASE WHEN regexp_matches(trim(geo_id2), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(geo_id2) AS BIGINT) END AS id,
       CASE WHEN regexp_matches(trim(hc01_est_vc01), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(hc01_est_vc01) AS BIGINT) END AS households
FROM acs_households
WHERE geo_id <> 'Id' AND (starts_with(geo_id, '8600000US') OR starts_with(geo_id, '1400000US'))
