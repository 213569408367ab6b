SELECT * FROM home_sales ANTI JOIN sales_file_ingest USING (sale_id)
UNION ALL
SELECT DISTINCT sale_id, status, type, closed_date, city, state
FROM sales_file_ingest JOIN sale_files USING (file_id)
QUALIFY rank() OVER (PARTITION BY sale_id ORDER BY delivered_at DESC, file_id DESC) = 1
