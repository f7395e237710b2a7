SELECT * FROM landing_records
