-- uses: block_list
SELECT * FROM point_issues ANTI JOIN block_list USING (member_id)
