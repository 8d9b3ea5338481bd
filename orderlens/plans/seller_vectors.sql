-- uses: catvec
SELECT * FROM sel_vec
