SELECT invoice_id, invoice_gross, invoice_discount, invoice_net,
       CAST(invoice_discount + invoice_net - invoice_gross AS DECIMAL(13,2)) AS difference
FROM invoices WHERE invoice_discount + invoice_net <> invoice_gross
