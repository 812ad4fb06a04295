-- Each row of amounts beside its gap and its ratio, which is rounded twice in whole-number arithmetic.
SELECT *,
       (monthly_theoretical_output_kwh - estimated_ev_demand_kwh)::DECIMAL(24, 2) AS supply_demand_gap_kwh,
       CASE WHEN estimated_ev_demand_kwh > 0
            THEN ((((monthly_theoretical_output_kwh * 100)::HUGEINT * 1000000000
                    // (estimated_ev_demand_kwh * 100)::HUGEINT + 5) // 10 + 50) // 100)::BIGINT * 0.000001
       END::DECIMAL(18, 6) AS connector_output_to_ev_input_rate
FROM amounts
