SELECT CAST(review_creation_date AS DATE) AS day, review_score, CAST(count(*) AS BIGINT) AS reviews
FROM order_reviews GROUP BY 1, 2
