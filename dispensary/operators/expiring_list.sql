-- Ten earliest expiries up to 2025-01-31 across stores.
SELECT CAST(row_number() OVER (ORDER BY expiry_date, medicine_id) AS INTEGER) AS rank, medicine_id,
       medicine_name AS medicine, expiry_date AS expiry
FROM medicines WHERE expiry_date <= DATE '2025-01-31' ORDER BY expiry_date, medicine_id LIMIT 10
