SELECT *, nullif(cost / ihc, 'nan') AS cpo, nullif(ihc_revenue / cost, 'nan') AS roas
FROM coded_report
