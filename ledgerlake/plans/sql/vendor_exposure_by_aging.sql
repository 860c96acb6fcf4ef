-- Open vendor items and amounts per vendor and due bucket of the net due date.
SELECT vendor,
       CASE WHEN (net_due_date - DATE '2023-07-03') <= 0 THEN 'Vencido' WHEN (net_due_date - DATE '2023-07-03') BETWEEN 1 AND 10 THEN 'Atenção' ELSE 'A Vencer' END AS due_bucket,
       count(*) AS items,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM ap_line_items
WHERE ledger = 'VEND' AND vendor IS NOT NULL AND substr(vendor, 1, 3) <> '309' AND document_type IS NOT NULL
GROUP BY 1, 2
