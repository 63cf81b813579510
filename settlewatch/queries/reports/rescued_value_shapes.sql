-- uses: ingest_settlement_files
WITH rescued AS (
    SELECT unnest(['settlement_amount', 'settlement_date', 'settled_timestamp']) AS column_name,
           rescued_data ->> column_name AS raw, landed_at
    FROM ingest_settlement_files
)
SELECT column_name, regexp_replace(regexp_replace(raw, '\pL+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
       count(*) AS value_count, min(raw) AS example, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM rescued
WHERE raw IS NOT NULL
GROUP BY ALL
