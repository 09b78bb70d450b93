-- Aid registrations, approvals and money totals per tenure and ZIP code.
SELECT 'owners' AS tenure, zip_code AS zipcode, CAST(sum(valid_registrations) AS BIGINT) AS registrations,
       CAST(sum(approved_for_fema_assistance) AS BIGINT) AS approved,
       CAST(sum(TRY_CAST(trim(replace(replace(total_approved_ihp_amount, '$', ''), ',', '')) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS approved_amount,
       CAST(sum(TRY_CAST(trim(replace(replace(total_damage, '$', ''), ',', '')) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS damage_amount
FROM aid_owners WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY zip_code
UNION ALL
SELECT 'renters', zip_code, CAST(sum(valid_registrations) AS BIGINT), CAST(sum(approved_for_fema_assistance) AS BIGINT),
       CAST(sum(TRY_CAST(trim(replace(replace(total_approved_ihp_amount, '$', ''), ',', '')) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)),
       CAST(NULL AS DECIMAL(18, 2))
FROM aid_renters WHERE disaster = 4332 AND county = 'Harris (County)' GROUP BY zip_code
