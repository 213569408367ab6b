SELECT
    file_id,
    fields[1]::BIGINT AS sale_id,
    fields[2] AS status,
    fields[3] AS type,
    fields[4] AS closed_date,
    fields[5] AS city,
    fields[6] AS state
FROM delivery_records
WHERE good
