"""Schemas of the tables that the import reads and writes."""

from collections.abc import Mapping

# The 34 columns of an extract record, in source order, with the type each is read as.
EXTRACT = {
    "hospital_name": "string",
    "clinic_attended": "string",
    "call_number": "string",
    "date_of_call": "date",
    "date_at_hospital": "date",
    "postcode_sector": "string",
    "call_category_gov_standard": "string",
    "nature_of_call": "string",
    "vehicle_callsign": "string",
    "hospital_area": "string",
    "time_at_hospital": "int",
    "time_hospital_notified": "int",
    "time_of_handover": "int",
    "time_vehicle_clear": "int",
    "overall_turnaround_tim_emins": "double",
    "haspenaltycandidate": "string",
    "crew_time_stamp_present": "string",
    "acute_time_stamp_present": "string",
    "rapid_handover_count": "int",
    "arr_vto_ntf_ymins": "double",
    "ntf_yto_hov_rmins": "double",
    "hov_rto_cl_rmins": "double",
    "crew_breach": "int",
    "acute_breach": "int",
    "a2h_0m_15m": "int",
    "a2h_15m_30m": "int",
    "a2h_30m_60m": "int",
    "a2h_60m_120m": "int",
    "a2h_over120m": "int",
    "a2h_over45m1": "int",
    "extract_from_date": "timestamp_ntz",
    "extract_to_date": "timestamp_ntz",
    "extract_run_date": "timestamp_ntz",
    "late_turnaround_reason": "string",
}

# Maps each timestamp column to its source time-of-day column (seconds since midnight).
EVENT_CLOCKS = {
    "date_time_at_hospital": "time_at_hospital",
    "date_time_hospital_notified": "time_hospital_notified",
    "date_time_of_handover": "time_of_handover",
    "date_time_vehicle_clear": "time_vehicle_clear",
}

ARRIVAL = {
    "primary_key": "string",
    **EXTRACT,
    **dict.fromkeys(EVENT_CLOCKS, "timestamp_ntz"),
}

HANDOVER = {
    **ARRIVAL,
    "encntr_id": "bigint",
    "match_type": "string",
    "import_datetime": "timestamp_ntz",
}

ATTENDANCE = {
    "encntr_id": "bigint",
    "local_patient_identifier": "string",
    "check_in_date_time": "timestamp_ntz",
    "check_out_date_time": "timestamp_ntz",
    "arrival_mode_mnemonic": "string",
    "ambulance_call_identifier": "string",
    "conveying_ambulance_trust": "string",
    "conveying_ambulance_trust_code": "string",
    "hospital_name": "string",
}

TABLES = {
    "extract_files": {
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "ambulance_arrivals": {"row_id": "bigint", **dict.fromkeys(EXTRACT, "string")},
    "ed_attendances": {**ATTENDANCE, "loaded_at": "timestamp_ntz"},
    "handover_imports": HANDOVER,
    "handover_stage": HANDOVER,
    "link_reviews": {
        "review_id": "bigint",
        "row_id": "bigint",
        "encntr_id": "bigint",
        "reviewed_on": "date",
        "is_match": "boolean",
    },
}

# Values of match_type, from the strictest rule to unmatched.
BY_KEY = "primary_key"
BY_VEHICLE = "vehicle_id/arrival_time"
BY_CALL = "call_id/arrival_time"
BY_TIME = "arrival time only"
UNMATCHED = "unmatched"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
