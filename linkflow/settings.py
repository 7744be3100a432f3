"""Site defaults and constants for the import. Jobs use them as default arguments."""

from datetime import time

HOME_HOSPITAL = "Ostlemere General"
AMBULANCE_SERVICE = "Varrowdale Ambulance Service"

# The import runs twice each morning and requires a minimum attendance count for the previous day.
SCHEDULE = (time(8, 45), time(9, 45))
MIN_DAILY_ATTENDANCES = 175

# An extract's header starts with these fields and appears in the first HEADER_SEARCH_LINES lines.
HEADER_START = ("HOSPITAL_NAME", "CLINIC_ATTENDED", "CALL_NUMBER")
HEADER_SEARCH_LINES = 100

# Maximum seconds between arrival and check-in, for full-key matches and looser rules respectively.
EXACT_WINDOW_S = 86_400
NEAR_WINDOW_S = 1_800
