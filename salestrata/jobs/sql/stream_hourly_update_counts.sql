SELECT to_timestamp(floor(epoch_us(changed_at) / 3600e6) * 3600) AS window_start, ship_mode,
  count(*) AS update_count, count(*) FILTER (delay > 86400e6) AS late_count,
  floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, epoch_us(delivered_at) - epoch_us(changed_at) AS delay FROM typed_updates)
GROUP BY ALL
