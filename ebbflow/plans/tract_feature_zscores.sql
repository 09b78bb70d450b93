-- Population z-score of every tract census feature over its non-null values.
WITH long AS (
  SELECT geoid_data, feature, value
  FROM (SELECT geoid_data, pct_surge, med_income, pct_white, pct_black, pct_hispanic, pct_asian, pct_hu_owned, pct_hu_vacant, gini_coeff, pct_flood, pct_poverty, med_age, pct_elderly, pct_children, pct_no_vehicle, pct_college, pct_unemployed, hhi_race, hhi_income, med_rent, med_home_value, pct_mobile_home, pct_limited_english FROM tract_census)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (pct_surge, med_income, pct_white, pct_black, pct_hispanic, pct_asian, pct_hu_owned, pct_hu_vacant, gini_coeff, pct_flood, pct_poverty, med_age, pct_elderly, pct_children, pct_no_vehicle, pct_college, pct_unemployed, hhi_race, hhi_income, med_rent, med_home_value, pct_mobile_home, pct_limited_english))
),
s AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM long GROUP BY feature)
SELECT geoid_data, feature, value, CASE WHEN sd <> 0 THEN (value - m) / sd END AS z
FROM long JOIN s USING (feature)
