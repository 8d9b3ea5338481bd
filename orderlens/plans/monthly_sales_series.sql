-- uses: series
SELECT seller_id, category, month, year, month_of_year, monthly_sales, previous_month_sales FROM series
