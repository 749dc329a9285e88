-- Monthly claim counts, reversals and net amounts by benefit type, over deduplicated claims.
WITH /*claims*/
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, claim_item,
       count(*) FILTER (WHERE claim_mnt > 0) AS claims,
       count(*) FILTER (WHERE claim_mnt < 0) AS reversals,
       CAST(sum(claim_mnt) AS DECIMAL(38,6)) AS net_amount
FROM clean_claims
GROUP BY 1, 2
