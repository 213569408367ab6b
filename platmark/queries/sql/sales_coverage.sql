SELECT
    (SELECT count(*) FROM home_sales) AS rows_read,
    count(*) AS kept_rows,
    count(*) - count(closed_date) AS missing_dates,
    count(closed_date) - count(closed_on) AS bad_dates,
    max(closed_on) AS last_closed,
    (SELECT count(*) FROM valid_sales) AS valid_rows,
    (SELECT count(*) FROM valid_sales WHERE aliased) AS aliased_rows
FROM kept_sales
