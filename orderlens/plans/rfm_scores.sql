-- uses: rfm
SELECT * FROM rfm
