-- Settings each store works with: its saved row, or the defaults (placeholder name: the store's own).
SELECT s.store_id, ss.store_id IS NOT NULL AS has_settings,
       CASE WHEN ss.store_id IS NOT NULL THEN ss.store_name ELSE s.store_name END AS store_name,
       CASE WHEN ss.store_id IS NOT NULL THEN ss.address ELSE '' END AS address,
       CASE WHEN ss.store_id IS NOT NULL THEN ss.phone ELSE '' END AS phone,
       CASE WHEN ss.store_id IS NOT NULL THEN ss.currency_symbol ELSE '₹' END AS currency_symbol,
       CASE WHEN ss.store_id IS NOT NULL THEN ss.tax_rate ELSE CAST(18.00 AS DECIMAL(5,2)) END AS tax_rate
FROM stores s LEFT JOIN store_settings ss ON ss.store_id = s.store_id
