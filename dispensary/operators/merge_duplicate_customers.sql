-- One row per buyer (store and name), with the records folded together and the rows that name them.
WITH c AS (SELECT *, lower(regexp_replace(customer_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS n FROM customers),
k AS (SELECT *, CASE WHEN store_id IS NULL OR n IS NULL OR n = '' THEN 'id ' || customer_id
                     ELSE store_id || ' ' || n END AS buyer FROM c),
b AS (SELECT buyer, min(customer_id) AS customer_id, max_by(phone, customer_id) FILTER (WHERE phone <> '') AS latest,
             min_by(coalesce(phone, chr(1)), customer_id) AS own, count(*) AS merged FROM k GROUP BY buyer),
i AS (SELECT buyer, count(*) AS n FROM invoices JOIN k USING (customer_id) GROUP BY buyer),
l AS (SELECT buyer, count(*) AS n FROM (SELECT DISTINCT sale_id, customer_id FROM invoice_items) JOIN k USING (customer_id) GROUP BY buyer)
SELECT customer_id, coalesce(latest, nullif(own, chr(1))) AS phone, merged,
       coalesce(i.n, 0) AS invoices, coalesce(l.n, 0) AS sale_lines
FROM b LEFT JOIN i USING (buyer) LEFT JOIN l USING (buyer)
