-- Per store product counts and stock value at cost.
SELECT store_id, count(*) AS total, count(*) FILTER (WHERE stock < 20) AS low,
       count(*) FILTER (WHERE stock = 0) AS out,
       CAST(coalesce(sum(stock * purchase_price), 0) AS DECIMAL(38,2)) AS value
FROM medicines GROUP BY store_id
