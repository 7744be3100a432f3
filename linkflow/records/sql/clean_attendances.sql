WITH feed AS (FROM ed_attendances)
FROM ({{numbered_attendances}})
