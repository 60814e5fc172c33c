-- Customer cards kept by the empty filter: every customer.
SELECT customer_id, store_id FROM customers
