-- First 50 sellable products per store by name, all categories, no term.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY medicine_name, medicine_id) AS rn
           FROM medicines WHERE stock > 0)
SELECT store_id, medicine_id, medicine_name, barcode, price, stock FROM r WHERE rn <= 50
