WITH records AS (FROM ambulance_arrivals)
FROM ({{typed_records}})
