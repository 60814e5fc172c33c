-- Inventory rows kept by the empty filter: every product.
SELECT medicine_id, store_id FROM medicines
