-- Products with stock above zero.
SELECT medicine_id, store_id, medicine_name, barcode, price, stock, category FROM medicines WHERE stock > 0
