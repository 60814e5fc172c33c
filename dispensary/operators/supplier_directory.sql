SELECT supplier_id, store_id, supplier_name, phone, city FROM suppliers
