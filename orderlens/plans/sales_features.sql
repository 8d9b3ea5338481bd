-- uses: series
SELECT seller_id, category, month, monthly_sales, previous_month_sales, scaled_previous, scaled_year, scaled_month FROM feat
