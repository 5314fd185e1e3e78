-- Member tickers matched to the directory (the later download, then the later entry, wins).
WITH entries AS (
    SELECT d.fetched_at, d.payload_id, e.key AS k, e.value AS v
    FROM directory_payloads d, json_each(d.content) AS e
), dir AS (
    SELECT upper(trim(json_extract_string(v, '$.ticker'))) AS ticker,
           lpad(trim(json_extract_string(v, '$.cik_str')), 10, '0') AS cik,
           row_number() OVER (PARTITION BY upper(trim(json_extract_string(v, '$.ticker')))
                              ORDER BY fetched_at DESC, payload_id DESC, rowid DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid FROM entries)
    WHERE json_extract_string(v, '$.ticker') IS NOT NULL AND json_extract_string(v, '$.cik_str') IS NOT NULL
), members AS (
    SELECT DISTINCT upper(trim(ticker)) AS ticker FROM baskets WHERE role = 'member'
)
SELECT m.ticker, d.cik, d.cik IS NOT NULL AS known
FROM members m LEFT JOIN (SELECT ticker, cik FROM dir WHERE rn = 1) d USING (ticker)
