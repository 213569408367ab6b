-- Every record of every delivered file after its header, as a list of unquoted fields.
SELECT
    file_id,
    delivered_at,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields,
    len(fields) = 7 AND regexp_full_match(fields[1], '[0-9]{1,18}') IS TRUE AS good
FROM (
    SELECT *, unnest(regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM (SELECT *, ltrim(decode(content, 'ignore'), chr(65279)) AS text FROM sale_files)
)
