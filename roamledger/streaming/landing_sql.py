"""DuckDB reference SQL for the output of the feed monitor in ``landing`` once all files have arrived."""

STREAM_FEED_ACTIVITY = """
SELECT org_name, (landed_at AT TIME ZONE 'UTC')::DATE - days_back::INT AS window_start, count(*) AS file_count,
    sum(bytes)::BIGINT AS byte_count, count(*) FILTER (bytes = 0) AS empty_count,
    count(DISTINCT file_bytes) FILTER (bytes > 0) AS distinct_contents
FROM (SELECT *, coalesce(octet_length(file_bytes), 0) AS bytes, unnest(range(7)) AS days_back FROM landing_files)
GROUP BY ALL"""
