SELECT *, TIMESTAMPTZ '2019-09-01 07:00:00+00' AS execution_datetime FROM landing_records
