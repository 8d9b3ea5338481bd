-- uses: points
SELECT * FROM routes
