-- uses: hops
SELECT from_stop_id, to_stop_id, count(*) AS hops, count(run_s) AS timed_hops,
    min(run_s) AS min_run_s, median(run_s) AS median_run_s, max(run_s) AS max_run_s
FROM hops
GROUP BY ALL
