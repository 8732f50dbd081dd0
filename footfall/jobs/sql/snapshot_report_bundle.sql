-- uses: weekly_report_bundle
SELECT * FROM weekly_report_bundle
