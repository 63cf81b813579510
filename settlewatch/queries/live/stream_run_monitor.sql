-- uses: flow_row_counts, layer_durations
SELECT run_id, sum(event_count)::BIGINT AS event_count, max(last_time) AS last_event_time,
       count(*) FILTER (flow_name IN ('transactions_bronze', 'settlements_bronze', 'transactions_parsed',
                                      'transactions_quarantine', 'transactions_silver', 'settlements_silver',
                                      'settlements_quarantine', 'reconciled')) AS flows_seen,
       coalesce(max(output_rows) FILTER (flow_name = 'transactions_bronze'), 0) AS txn_bronze_count,
       coalesce(max(output_rows) FILTER (flow_name = 'settlements_bronze'), 0) AS settlement_bronze_count,
       coalesce(max(output_rows) FILTER (flow_name = 'reconciled'), 0) AS gold_count, total_duration
FROM flow_row_counts JOIN layer_durations USING (run_id)
GROUP BY ALL
