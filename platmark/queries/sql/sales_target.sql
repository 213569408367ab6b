SELECT city, state, count(*) AS sales
FROM valid_sales
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state
HAVING sales >= 6
