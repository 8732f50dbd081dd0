SELECT * FROM members WHERE member_source = '08'
