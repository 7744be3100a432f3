-- The rows of `warehouse` that checked in on the day before the `run`.
SELECT count(*) FROM warehouse WHERE check_in_date_time::DATE = (SELECT run_time::DATE - 1 FROM run)
