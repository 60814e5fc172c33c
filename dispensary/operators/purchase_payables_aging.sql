-- Unpaid purchases per supplier by age at 2025-01-01.
WITH p AS (SELECT supplier_id, coalesce(total_cost, 0) AS c, purchase_date,
                  DATE '2025-01-01' - purchase_date AS age
           FROM purchases WHERE payment_status = 'Pending' AND supplier_id IS NOT NULL),
g AS (SELECT supplier_id,
             CAST(coalesce(sum(c), 0) AS DECIMAL(38,2)) AS pending_total,
             CAST(coalesce(sum(c) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS days_0_30,
             CAST(coalesce(sum(c) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS days_31_60,
             CAST(coalesce(sum(c) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS days_61_90,
             CAST(coalesce(sum(c) FILTER (WHERE age > 90), 0) AS DECIMAL(38,2)) AS over_90,
             CAST(coalesce(sum(c) FILTER (WHERE age < 0), 0) AS DECIMAL(38,2)) AS future_dated,
             CAST(coalesce(sum(c) FILTER (WHERE purchase_date IS NULL), 0) AS DECIMAL(38,2)) AS undated,
             min(purchase_date) AS oldest_purchase
      FROM p GROUP BY supplier_id)
SELECT g.supplier_id, s.store_id, s.supplier_name, g.pending_total, g.days_0_30, g.days_31_60, g.days_61_90,
       g.over_90, g.future_dated, g.undated, g.oldest_purchase
FROM g LEFT JOIN suppliers s ON s.supplier_id = g.supplier_id
