-- The target's rows with the minutes from arrival to handover.
SELECT *, date_diff('microsecond', date_time_at_hospital, date_time_of_handover) / 60e6 AS wait_mins
FROM handover_imports
