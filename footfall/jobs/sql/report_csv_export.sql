-- uses: tenant_report
SELECT * FROM tenant_report
