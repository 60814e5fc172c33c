-- Per product name, the three others most often on the same invoice.
WITH b AS (SELECT DISTINCT i.invoice_id, m.medicine_name AS n FROM invoice_items i JOIN medicines m USING (medicine_id)
           WHERE i.invoice_id IS NOT NULL),
held AS (SELECT n, count(*) AS baskets FROM b GROUP BY n),
p AS (SELECT x.n AS a, y.n AS c, count(*) AS together FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.n <> y.n GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY together DESC, c) AS rank FROM p)
SELECT a AS medicine_name, CAST(rank AS INTEGER) AS rank, c AS companion, together, together / baskets AS share
FROM r JOIN held ON n = a WHERE rank <= 3
