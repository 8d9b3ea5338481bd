-- uses: rfm
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       count(*) / (SELECT count(*) FROM rfm_seg) AS share
FROM rfm_seg GROUP BY segment
