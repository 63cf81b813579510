-- The data lines of all files, whatever their suffix, typed and rescued.
WITH split AS (
    SELECT *,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM settlement_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT *, trim(f[3], ' ') AS amount_text, trim(f[5], ' ') AS date_text, trim(f[6], ' ') AS time_text,
           CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount_text AS DECIMAL(10, 2)) END AS settlement_amount,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_text AS DATE) END AS settlement_date,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN timezone('UTC', try_cast(time_text AS TIMESTAMP))
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS settled_timestamp,
           map_from_entries([entry FOR entry IN [
               {'name': 'settlement_amount', 'raw': if(settlement_amount IS NULL, f[3], NULL)},
               {'name': 'settlement_date', 'raw': if(settlement_date IS NULL, f[5], NULL)},
               {'name': 'settled_timestamp', 'raw': if(settled_timestamp IS NULL, f[6], NULL)},
               {'name': 'extra', 'raw': if(len(f) > 6, line_text, NULL)}
           ] IF entry.raw IS NOT NULL]) AS rescued
    FROM split
)
SELECT f[1] AS txn_id, f[2] AS rrn, settlement_amount, f[4] AS settlement_status, settlement_date,
       settled_timestamp, nullif(array_to_string(map_keys(rescued), ','), '') AS rescued_columns,
       nullif(to_json(rescued)::VARCHAR, '{}') AS rescued_data,
       file_name, line_no, landed_at, fetched_at AS ingested_time
FROM typed
