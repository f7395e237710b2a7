SELECT *, true, TIMESTAMPTZ '2019-09-01 07:00:00+00', TIMESTAMPTZ '2020-12-31 00:00:00+00'
FROM order_source
WHERE order_id NOT IN (SELECT order_id FROM judged_versions WHERE is_current AND NOT changed)
