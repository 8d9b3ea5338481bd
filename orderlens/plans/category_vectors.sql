-- uses: catvec
SELECT * FROM cat_vec
