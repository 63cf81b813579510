-- uses: clean_transactions, clean_settlements
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT txn_id, rrn FROM clean_transactions UNION SELECT txn_id, rrn FROM clean_settlements)
    WHERE trim(rrn, ' ') <> ''
), reaches(rrn, label) AS (
    SELECT rrn, min(txn_id) FROM links GROUP BY rrn
    UNION
    SELECT far.rrn, label FROM reaches JOIN links AS near USING (rrn) JOIN links AS far USING (txn_id)
), members AS (
    SELECT txn_id, rrn, min(label) AS group_id FROM links JOIN reaches USING (rrn) GROUP BY ALL
)
SELECT DISTINCT txn_id, group_id, group_size, rrn_count
FROM members
JOIN (
    SELECT group_id, count(DISTINCT txn_id) AS group_size, count(DISTINCT rrn) AS rrn_count FROM members GROUP BY ALL
) USING (group_id)
WHERE group_size >= 2
