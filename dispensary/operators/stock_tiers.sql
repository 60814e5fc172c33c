-- Storefront badge per product.
SELECT medicine_id,
       CASE WHEN stock <= 0 THEN 'Out of Stock' WHEN stock < 10 THEN 'Low Stock'
            WHEN stock < 50 THEN 'Selling Fast' WHEN stock IS NOT NULL THEN 'In Stock' END AS tier,
       upper(substring(medicine_name, 1, 2)) AS initials,
       CASE WHEN category IS NULL OR category = '' THEN 'General' ELSE category END AS category_label
FROM medicines
