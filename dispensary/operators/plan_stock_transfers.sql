-- Offers and needs of an item as two queues of units; the overlaps are the units to move.
WITH l AS (SELECT lower(regexp_replace(medicine_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS item, medicine_id, store_id,
                  stock, expiry_date, CAST(stock AS BIGINT) - coalesce(minimum_stock_level, 10) AS spare
           FROM medicines WHERE store_id IS NOT NULL AND stock IS NOT NULL),
g AS (SELECT *, sum(spare) OVER (PARTITION BY item ORDER BY expiry_date, medicine_id) AS e FROM l
      WHERE item <> '' AND spare > 0 AND expiry_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-01'),
t AS (SELECT *, sum(-spare) OVER (PARTITION BY item ORDER BY stock, medicine_id) AS e FROM l WHERE item <> '' AND spare < 0)
SELECT g.medicine_id AS from_medicine_id, t.medicine_id AS to_medicine_id, g.store_id AS from_store_id,
       t.store_id AS to_store_id, CAST(least(g.e, t.e) - greatest(g.e - g.spare, t.e + t.spare) AS BIGINT) AS units
FROM g JOIN t ON g.item = t.item AND least(g.e, t.e) > greatest(g.e - g.spare, t.e + t.spare)
