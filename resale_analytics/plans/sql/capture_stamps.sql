-- UTC capture stamp, ISO time, date and the stamp read back, per distinct page.
WITH d AS (SELECT DISTINCT run_id, page_seq, timezone('UTC', captured_at) AS t FROM catalog_pages)
SELECT run_id, page_seq, strftime(t, '%Y%m%d_%H%M%S') AS stamp,
       CASE WHEN microsecond(t) % 1000000 = 0 THEN strftime(t, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(t, '%Y-%m-%dT%H:%M:%S.%f') END AS iso_time,
       CAST(t AS DATE) AS capture_date, date_trunc('second', t) AS stamp_back
FROM d
