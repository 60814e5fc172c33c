-- Registered suppliers per store.
SELECT store_id, count(*) AS total_suppliers FROM suppliers GROUP BY store_id
