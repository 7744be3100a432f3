-- The names of the 34 extract columns, in order, as a list.
[
    'hospital_name', 'clinic_attended', 'call_number', 'date_of_call', 'date_at_hospital',
    'postcode_sector', 'call_category_gov_standard', 'nature_of_call', 'vehicle_callsign',
    'hospital_area', 'time_at_hospital', 'time_hospital_notified', 'time_of_handover',
    'time_vehicle_clear', 'overall_turnaround_tim_emins', 'haspenaltycandidate',
    'crew_time_stamp_present', 'acute_time_stamp_present', 'rapid_handover_count',
    'arr_vto_ntf_ymins', 'ntf_yto_hov_rmins', 'hov_rto_cl_rmins', 'crew_breach',
    'acute_breach', 'a2h_0m_15m', 'a2h_15m_30m', 'a2h_30m_60m', 'a2h_60m_120m', 'a2h_over120m',
    'a2h_over45m1', 'extract_from_date', 'extract_to_date', 'extract_run_date',
    'late_turnaround_reason'
]
