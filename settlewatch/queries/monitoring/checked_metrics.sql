-- The metrics that anomaly detection checks, with their kind and their layer.
SELECT * FROM (VALUES
    ('txn_bronze_count', true, 'bronze', 1), ('settlement_bronze_count', true, 'bronze', 1),
    ('settlement_rescued_count', false, 'bronze', 1), ('bronze_duration', true, 'bronze', 1),
    ('txn_silver_count', true, 'silver', 2), ('txn_silver_reject_count', false, 'silver', 2),
    ('settlement_silver_count', true, 'silver', 2), ('txn_rejection_rate', false, 'silver', 2),
    ('silver_duration', true, 'silver', 2),
    ('gold_discrep_unsettled_success_count', false, 'gold', 3), ('gold_discrep_stale_pending_count', false, 'gold', 3),
    ('orphan_record_count', false, 'gold', 3), ('discrepancy_rate', false, 'gold', 3),
    ('gold_duration', true, 'gold', 3),
    ('total_duration', true, 'overall', 4)
) AS metrics(metric, dense, layer, depth)
