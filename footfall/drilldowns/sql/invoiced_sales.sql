-- uses: sale_rows
SELECT * FROM sale_rows WHERE invoice_original_amount > 0
