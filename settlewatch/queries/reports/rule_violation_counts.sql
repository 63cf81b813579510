-- uses: bronze_rows
WITH dated AS (
    SELECT *, timezone('UTC', arrived)::DATE AS arrival_date,
           count(*) OVER (PARTITION BY source, arrival_date) AS day_rows
    FROM bronze_rows
)
SELECT source, arrival_date, rule, count(*) AS broken_rows,
       count(*) FILTER (failed_rules = rule) AS sole_cause_rows, count(*) / max(day_rows) AS broken_share
FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS rule FROM dated WHERE verdict = 'quarantined')
GROUP BY ALL
