-- Customer cards with initial and placeholders.
SELECT customer_id, store_id, customer_name,
       CASE WHEN customer_name IS NULL THEN '' ELSE upper(substring(customer_name, 1, 1)) END AS initial,
       CASE WHEN phone IS NULL OR phone = '' THEN 'No Phone' ELSE phone END AS phone_label,
       CASE WHEN city IS NULL OR city = '' THEN 'No City' ELSE city END AS city_label
FROM customers
