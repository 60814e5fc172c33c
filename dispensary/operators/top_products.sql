-- Ten best-selling product names per store by units, revenue at captured else list price.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
g AS (
  SELECT l.store_id, m.medicine_name, sum(l.quantity) AS quantity,
         sum(l.quantity * coalesce(l.price_per_unit, m.price)) AS revenue
  FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY quantity DESC NULLS LAST, medicine_name) AS rank FROM g)
SELECT store_id, CAST(rank AS INTEGER) AS rank, medicine_name, CAST(quantity AS BIGINT) AS quantity,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM r WHERE rank <= 10
