-- Each receipt once.
SELECT DISTINCT * FROM send_receipts
