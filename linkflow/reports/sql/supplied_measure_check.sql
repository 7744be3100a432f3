WITH timed AS (
    SELECT *, epoch_us(date_time_at_hospital) AS arrived, epoch_us(date_time_hospital_notified) AS notified,
        epoch_us(date_time_of_handover) AS handed_over, epoch_us(date_time_vehicle_clear) AS clear
    FROM ({{handover_waits}})
), compared AS (
    SELECT primary_key, hospital_name, unnest([
        ('overall_turnaround_tim_emins', overall_turnaround_tim_emins, (clear - arrived) / 60e6),
        ('arr_vto_ntf_ymins', arr_vto_ntf_ymins, (notified - arrived) / 60e6),
        ('ntf_yto_hov_rmins', ntf_yto_hov_rmins, (handed_over - notified) / 60e6),
        ('hov_rto_cl_rmins', hov_rto_cl_rmins, (clear - handed_over) / 60e6),
        ('a2h_0m_15m', a2h_0m_15m, (wait_mins <= 15)::INT),
        ('a2h_15m_30m', a2h_15m_30m, (wait_mins > 15 AND wait_mins <= 30)::INT),
        ('a2h_30m_60m', a2h_30m_60m, (wait_mins > 30 AND wait_mins <= 60)::INT),
        ('a2h_60m_120m', a2h_60m_120m, (wait_mins > 60 AND wait_mins <= 120)::INT),
        ('a2h_over120m', a2h_over120m, (wait_mins > 120)::INT),
        ('a2h_over45m1', a2h_over45m1, (wait_mins > 45)::INT)
    ]::STRUCT(measure VARCHAR, supplied DOUBLE, computed DOUBLE)[], recursive := true)
    FROM timed
)
SELECT primary_key, measure, hospital_name, supplied, computed
FROM compared
WHERE abs(supplied - computed) > 0.51
