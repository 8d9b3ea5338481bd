-- uses: points
SELECT * FROM seller_pts
