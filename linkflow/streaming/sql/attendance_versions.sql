SELECT DISTINCT * EXCLUDE (loaded_at) FROM ed_attendances
