-- uses: customer_totals
SELECT * FROM customer_totals
