-- uses: source_growth
SELECT mydate, member_count AS hq_member, cum_sum AS hq_cum FROM source_growth WHERE member_source = '08'
