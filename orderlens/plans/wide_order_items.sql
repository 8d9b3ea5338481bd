-- uses: wide
SELECT * FROM wide
