-- Per store money at risk from expiry relative to 2025-01-01.
WITH p AS (SELECT *, CAST(expiry_date - DATE '2025-01-01' AS INTEGER) AS d, purchase_price * stock AS v
           FROM medicines WHERE stock > 0)
SELECT store_id,
       CAST(coalesce(sum(v) FILTER (WHERE d < 0), 0) AS DECIMAL(38,2)) AS expired_loss,
       CAST(coalesce(sum(v) FILTER (WHERE d BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS critical_risk,
       count(*) FILTER (WHERE d < 0) AS expired_count,
       count(*) FILTER (WHERE d BETWEEN 0 AND 30) AS critical_count,
       count(*) FILTER (WHERE d BETWEEN 30 AND 90) AS upcoming_count
FROM p GROUP BY store_id
