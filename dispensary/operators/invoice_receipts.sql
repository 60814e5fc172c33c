-- One nested receipt per named-customer invoice.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
h AS (SELECT i.*, c.customer_name FROM invoices i JOIN customers c ON c.customer_id = i.customer_id),
il AS (SELECT l.invoice_id, l.sale_id, m.medicine_name, l.quantity, l.price_per_unit,
              CAST(l.quantity * l.price_per_unit AS DECIMAL(21,2)) AS total
       FROM lines l JOIN medicines m ON m.medicine_id = l.medicine_id),
g AS (SELECT invoice_id, list({'medicine_name': medicine_name, 'quantity': quantity,
                              'price_per_unit': price_per_unit, 'total': total} ORDER BY sale_id) AS items
      FROM il GROUP BY 1)
SELECT h.invoice_id, h.sale_date, h.customer_name, h.payment_mode, h.total_amount, h.discount,
       coalesce(g.items, []) AS items,
       CAST(CASE WHEN h.discount > 0 THEN h.total_amount + h.discount END AS DECIMAL(11,2)) AS subtotal
FROM h LEFT JOIN g ON g.invoice_id = h.invoice_id
