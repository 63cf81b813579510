-- uses: reconcile_rolling
WITH latencies AS (
    SELECT payee_bank, channel, count(*) AS n,
           list_sort(list((epoch_us(settled_timestamp) - epoch_us(initiated_timestamp)) / 1e6)) AS ascending
    FROM reconcile_rolling WHERE flag = 0 GROUP BY ALL
)
SELECT payee_bank, channel, n AS settled_count, list_avg(ascending) AS mean_seconds,
       ascending[(50 * n + 99) // 100] AS p50_seconds, ascending[(95 * n + 99) // 100] AS p95_seconds,
       ascending[(99 * n + 99) // 100] AS p99_seconds,
       len([latency FOR latency IN ascending IF latency > 86400]) AS over_one_day
FROM latencies
