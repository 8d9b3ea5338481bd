-- uses: rfm
SELECT * FROM rfm_seg
