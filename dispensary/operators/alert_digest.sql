-- Per store five low-stock then five expiry entries with the badge text (as_of 2025-01-01).
WITH low AS (
  SELECT m.store_id, m.medicine_id, m.medicine_name, m.stock,
         row_number() OVER (PARTITION BY m.store_id ORDER BY m.stock, m.medicine_id) AS rank
  FROM medicines m WHERE m.stock < coalesce(m.minimum_stock_level, 10)),
due AS (
  SELECT store_id, medicine_id, medicine_name, expiry_date,
         row_number() OVER (PARTITION BY store_id ORDER BY expiry_date, medicine_id) AS rank
  FROM medicines WHERE expiry_date <= DATE '2025-01-31'),
e AS (
  SELECT store_id, 0 AS part, rank, 'low_stock' AS kind, medicine_id, 'Low Stock Alert' AS title,
         medicine_name || ' is running low (' || CAST(stock AS VARCHAR) || ' left)' AS message
  FROM low WHERE rank <= 5
  UNION ALL
  SELECT store_id, 1, rank, 'expiry', medicine_id, 'Expiry Warning',
         medicine_name || ' expires on ' || strftime(expiry_date, '%Y-%m-%d')
  FROM due WHERE rank <= 5),
n AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY part, rank) AS position,
             count(*) OVER (PARTITION BY store_id) AS cnt FROM e)
SELECT store_id, CAST(position AS INTEGER) AS position, kind, medicine_id, title, message,
       CASE WHEN cnt > 9 THEN '9+' ELSE CAST(cnt AS VARCHAR) END AS badge
FROM n
