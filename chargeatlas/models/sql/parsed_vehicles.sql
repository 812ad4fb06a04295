-- Every register row beside its typed values.
SELECT *,
       list_transform(
           [objectid, first_nz_registration_year, first_nz_registration_month],
           lambda t: TRY_CAST(TRY_CAST(regexp_extract(t, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
                                       AS DECIMAL(38, 0)) AS BIGINT)) AS numbers,
       numbers[1] AS vehicle_id,
       upper(nullif(trim(tla, ' '), '')) AS district_name,
       upper(nullif(trim(motive_power, ' '), '')) AS power,
       CASE power WHEN 'ELECTRIC' THEN 'BEV' WHEN 'PLUGIN PETROL HYBRID' THEN 'PHEV' END AS ev_type,
       numbers[2] AS first_registration_year,
       numbers[3] AS first_registration_month,
       numbers[2]::HUGEINT * 12 + numbers[3] - 1 AS elapsed,
       CASE WHEN elapsed BETWEEN 12 AND 119999
            THEN make_date((elapsed // 12)::INT, (elapsed % 12 + 1)::INT, 1) END AS first_registration_month_date
FROM motor_vehicle_raw
