-- Five supplier names per store with the highest purchase spend.
WITH spend AS (
  SELECT supplier_id, count(*) AS orders, sum(coalesce(total_cost, 0)) AS value,
         sum(CASE WHEN payment_status = 'Pending' THEN coalesce(total_cost, 0) ELSE 0 END) AS pending
  FROM purchases WHERE supplier_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT s.store_id, s.supplier_name, sum(p.orders) AS total_orders, sum(p.value) AS total_purchase_value,
         sum(p.pending) AS pending_amount
  FROM suppliers s JOIN spend p ON p.supplier_id = s.supplier_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total_purchase_value DESC, supplier_name) AS rank FROM g)
SELECT store_id, CAST(rank AS INTEGER) AS rank, supplier_name, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_purchase_value AS DECIMAL(38,2)) AS total_purchase_value,
       CAST(pending_amount AS DECIMAL(38,2)) AS pending_amount
FROM r WHERE rank <= 5
