SELECT
    make_timestamp(epoch_us(discharged_at))::DATE AS discharge_day,
    count(*) AS n_rows,
    count(*) FILTER (loaded_at > discharged_at + INTERVAL 168 HOUR) AS n_late,
    count(*) - count(readmitted_label) AS n_null_label,
    count(*) FILTER (readmitted_label = 1) AS n_positive,
    count(*) FILTER (
        list_sum([number_outpatient, number_emergency, number_inpatient]) >= 6
        OR number_inpatient >= 2
        OR time_in_hospital >= 8
    ) AS n_rule_positive
FROM encounters
WHERE discharged_at IS NOT NULL
GROUP BY discharge_day
