-- uses: series
SELECT category, CAST(total AS DOUBLE) AS total_sales, total >= 1000 AS is_major FROM cat_totals
