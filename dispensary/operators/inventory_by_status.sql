-- Membership of products in the all, low (1-19) and out tabs.
SELECT store_id, 'all' AS status, medicine_id FROM medicines
UNION ALL SELECT store_id, 'low', medicine_id FROM medicines WHERE stock > 0 AND stock < 20
UNION ALL SELECT store_id, 'out', medicine_id FROM medicines WHERE stock = 0
