-- uses: sale_rows
SELECT *, coalesce(sales_settlement_amount, invoice_original_amount) AS presumed_payment FROM sale_rows
