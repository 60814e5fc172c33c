-- Every row breaking keys, unique values, foreign keys, required values or text lengths.
WITH v AS (
  SELECT 'stores' AS table_name, 'primary_key' AS rule, 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS key_value FROM stores GROUP BY store_id HAVING count(*) > 1
  UNION ALL SELECT 'store_settings', 'primary_key', 'id', CAST(id AS VARCHAR) FROM store_settings GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'admins', 'primary_key', 'id', CAST(id AS VARCHAR) FROM admins GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'suppliers', 'primary_key', 'supplier_id', CAST(supplier_id AS VARCHAR) FROM suppliers GROUP BY supplier_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'primary_key', 'customer_id', CAST(customer_id AS VARCHAR) FROM customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'medicines', 'primary_key', 'medicine_id', CAST(medicine_id AS VARCHAR) FROM medicines GROUP BY medicine_id HAVING count(*) > 1
  UNION ALL SELECT 'invoices', 'primary_key', 'invoice_id', CAST(invoice_id AS VARCHAR) FROM invoices GROUP BY invoice_id HAVING count(*) > 1
  UNION ALL SELECT 'invoice_items', 'primary_key', 'sale_id', CAST(sale_id AS VARCHAR) FROM invoice_items GROUP BY sale_id HAVING count(*) > 1
  UNION ALL SELECT 'purchases', 'primary_key', 'purchase_id', CAST(purchase_id AS VARCHAR) FROM purchases GROUP BY purchase_id HAVING count(*) > 1
  UNION ALL SELECT 'notifications', 'primary_key', 'id', CAST(id AS VARCHAR) FROM notifications GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'stores', 'not_null', 'store_name', CAST(store_id AS VARCHAR) FROM stores WHERE store_name IS NULL
  UNION ALL SELECT 'medicines', 'not_null', 'medicine_name', CAST(medicine_id AS VARCHAR) FROM medicines WHERE medicine_name IS NULL
  UNION ALL SELECT 'suppliers', 'not_null', 'supplier_name', CAST(supplier_id AS VARCHAR) FROM suppliers WHERE supplier_name IS NULL
  UNION ALL SELECT 'notifications', 'not_null', 'message', CAST(id AS VARCHAR) FROM notifications WHERE message IS NULL
  UNION ALL SELECT 'admins', 'not_null', 'username', CAST(id AS VARCHAR) FROM admins WHERE username IS NULL
  UNION ALL SELECT 'medicines', 'unique', 'barcode', CAST(medicine_id AS VARCHAR) FROM medicines WHERE barcode IN (SELECT barcode FROM medicines WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) > 1)
  UNION ALL SELECT 'stores', 'unique', 'domain', CAST(store_id AS VARCHAR) FROM stores WHERE domain IN (SELECT domain FROM stores WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) > 1)
  UNION ALL SELECT 'store_settings', 'unique', 'store_id', CAST(id AS VARCHAR) FROM store_settings WHERE store_id IN (SELECT store_id FROM store_settings WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
  UNION ALL SELECT 'admins', 'unique', 'username', CAST(id AS VARCHAR) FROM admins WHERE username IN (SELECT username FROM admins WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'admins', 'unique', 'email', CAST(id AS VARCHAR) FROM admins WHERE email IN (SELECT email FROM admins WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'store_settings', 'foreign_key', 'store_id', CAST(id AS VARCHAR) FROM store_settings WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'admins', 'foreign_key', 'store_id', CAST(id AS VARCHAR) FROM admins WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'suppliers', 'foreign_key', 'store_id', CAST(supplier_id AS VARCHAR) FROM suppliers WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'customers', 'foreign_key', 'store_id', CAST(customer_id AS VARCHAR) FROM customers WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'medicines', 'foreign_key', 'store_id', CAST(medicine_id AS VARCHAR) FROM medicines WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'invoices', 'foreign_key', 'store_id', CAST(invoice_id AS VARCHAR) FROM invoices WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'invoice_items', 'foreign_key', 'store_id', CAST(sale_id AS VARCHAR) FROM invoice_items WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'purchases', 'foreign_key', 'store_id', CAST(purchase_id AS VARCHAR) FROM purchases WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'notifications', 'foreign_key', 'store_id', CAST(id AS VARCHAR) FROM notifications WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'medicines', 'foreign_key', 'supplier_id', CAST(medicine_id AS VARCHAR) FROM medicines WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'purchases', 'foreign_key', 'supplier_id', CAST(purchase_id AS VARCHAR) FROM purchases WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'invoices', 'foreign_key', 'customer_id', CAST(invoice_id AS VARCHAR) FROM invoices WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'invoice_items', 'foreign_key', 'customer_id', CAST(sale_id AS VARCHAR) FROM invoice_items WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'invoice_items', 'foreign_key', 'medicine_id', CAST(sale_id AS VARCHAR) FROM invoice_items WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
  UNION ALL SELECT 'purchases', 'foreign_key', 'medicine_id', CAST(purchase_id AS VARCHAR) FROM purchases WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
  UNION ALL SELECT 'invoice_items', 'foreign_key', 'invoice_id', CAST(sale_id AS VARCHAR) FROM invoice_items WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
  UNION ALL SELECT 'stores', 'length', 'store_name', CAST(store_id AS VARCHAR) FROM stores WHERE length(store_name) > 100
  UNION ALL SELECT 'stores', 'length', 'domain', CAST(store_id AS VARCHAR) FROM stores WHERE length(domain) > 100
  UNION ALL SELECT 'store_settings', 'length', 'store_name', CAST(id AS VARCHAR) FROM store_settings WHERE length(store_name) > 100
  UNION ALL SELECT 'store_settings', 'length', 'phone', CAST(id AS VARCHAR) FROM store_settings WHERE length(phone) > 20
  UNION ALL SELECT 'store_settings', 'length', 'currency_symbol', CAST(id AS VARCHAR) FROM store_settings WHERE length(currency_symbol) > 5
  UNION ALL SELECT 'admins', 'length', 'username', CAST(id AS VARCHAR) FROM admins WHERE length(username) > 50
  UNION ALL SELECT 'admins', 'length', 'email', CAST(id AS VARCHAR) FROM admins WHERE length(email) > 100
  UNION ALL SELECT 'admins', 'length', 'role', CAST(id AS VARCHAR) FROM admins WHERE length(role) > 20
  UNION ALL SELECT 'suppliers', 'length', 'supplier_name', CAST(supplier_id AS VARCHAR) FROM suppliers WHERE length(supplier_name) > 100
  UNION ALL SELECT 'suppliers', 'length', 'phone', CAST(supplier_id AS VARCHAR) FROM suppliers WHERE length(phone) > 15
  UNION ALL SELECT 'suppliers', 'length', 'city', CAST(supplier_id AS VARCHAR) FROM suppliers WHERE length(city) > 50
  UNION ALL SELECT 'customers', 'length', 'customer_name', CAST(customer_id AS VARCHAR) FROM customers WHERE length(customer_name) > 100
  UNION ALL SELECT 'customers', 'length', 'phone', CAST(customer_id AS VARCHAR) FROM customers WHERE length(phone) > 15
  UNION ALL SELECT 'customers', 'length', 'city', CAST(customer_id AS VARCHAR) FROM customers WHERE length(city) > 50
  UNION ALL SELECT 'medicines', 'length', 'medicine_name', CAST(medicine_id AS VARCHAR) FROM medicines WHERE length(medicine_name) > 100
  UNION ALL SELECT 'medicines', 'length', 'category', CAST(medicine_id AS VARCHAR) FROM medicines WHERE length(category) > 50
  UNION ALL SELECT 'medicines', 'length', 'barcode', CAST(medicine_id AS VARCHAR) FROM medicines WHERE length(barcode) > 100
  UNION ALL SELECT 'medicines', 'length', 'batch_number', CAST(medicine_id AS VARCHAR) FROM medicines WHERE length(batch_number) > 50
  UNION ALL SELECT 'invoices', 'length', 'payment_mode', CAST(invoice_id AS VARCHAR) FROM invoices WHERE length(payment_mode) > 50
  UNION ALL SELECT 'purchases', 'length', 'payment_status', CAST(purchase_id AS VARCHAR) FROM purchases WHERE length(payment_status) > 20
  UNION ALL SELECT 'notifications', 'length', 'type', CAST(id AS VARCHAR) FROM notifications WHERE length(type) > 20)
SELECT DISTINCT * FROM v
