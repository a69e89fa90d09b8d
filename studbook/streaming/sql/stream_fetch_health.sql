SELECT
    date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS num_fetches,
    count(*) FILTER ((http_status < 400) IS NOT TRUE) AS num_failed,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS num_late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM breed_payloads)
GROUP BY hour_start
