SELECT * FROM coded_report
