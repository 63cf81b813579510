-- uses: reconcile_rolling, checked_lines
SELECT txn_id, reconciliation, amount,
       CASE WHEN 'quarantined' IN fates THEN 'quarantined'
            WHEN 'undecided' IN fates THEN 'undecided'
            WHEN 'skipped' IN fates THEN 'skipped_file'
            ELSE 'no_line' END AS cause,
       coalesce(len(fates), 0) AS line_count
FROM reconcile_rolling
LEFT JOIN (SELECT txn_id, list(if(is_csv, verdict, 'skipped')) AS fates FROM checked_lines GROUP BY ALL) USING (txn_id)
WHERE settlement_txn_id IS NULL
