-- Exact units of the ten best-selling names per store (the approximate report must lie within its bound of these).
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
g AS (SELECT l.store_id, m.medicine_name, sum(l.quantity) AS quantity
      FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY quantity DESC NULLS LAST, medicine_name) AS rank FROM g)
SELECT store_id, CAST(rank AS INTEGER) AS rank, medicine_name, CAST(quantity AS BIGINT) AS quantity FROM r WHERE rank <= 10
