-- uses: sale_rows, block_list
SELECT * FROM sale_rows ANTI JOIN block_list USING (member_id) WHERE invoice_original_amount > 0
