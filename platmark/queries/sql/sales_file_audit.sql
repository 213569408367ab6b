SELECT
    file_id,
    count(good) AS records,
    count(*) FILTER (good) AS good_records,
    count(*) FILTER (NOT good) AS rejected_records,
    bad_encoding,
    resent
FROM (
    SELECT
        file_id,
        encode(decode(content, 'ignore')) <> content AS bad_encoding,
        file_id > min(file_id) OVER (PARTITION BY content) AS resent
    FROM sale_files
) LEFT JOIN delivery_records USING (file_id)
GROUP BY ALL
