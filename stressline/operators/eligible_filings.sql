-- Annual and quarterly reports of each company's latest index download, dated by report or filing date.
WITH latest AS (
    SELECT cik, max(fetched_at) AS f FROM filing_index_payloads GROUP BY cik
), chosen AS (
    SELECT DISTINCT p.cik, p.content
    FROM filing_index_payloads p JOIN latest l ON p.cik = l.cik AND p.fetched_at = l.f
), a AS (
    SELECT cik,
           try_cast(json_extract(content, '$.filings.recent.form') AS VARCHAR[]) AS form,
           try_cast(json_extract(content, '$.filings.recent.accessionNumber') AS VARCHAR[]) AS acc,
           try_cast(json_extract(content, '$.filings.recent.primaryDocument') AS VARCHAR[]) AS doc,
           try_cast(json_extract(content, '$.filings.recent.reportDate') AS VARCHAR[]) AS rep,
           try_cast(json_extract(content, '$.filings.recent.filingDate') AS VARCHAR[]) AS fil
    FROM chosen
), n AS (
    SELECT *, least(coalesce(len(form), 0), coalesce(len(acc), 0), coalesce(len(doc), 0),
                    coalesce(len(rep), 0), coalesce(len(fil), 0)) AS n
    FROM a
), rows AS (
    SELECT cik, CAST(i AS BIGINT) AS pos, form[i + 1] AS form,
           try_cast(coalesce(nullif(rep[i + 1], ''), nullif(fil[i + 1], '')) AS DATE) AS date,
           'archives/data/' || CAST(CAST(cik AS BIGINT) AS VARCHAR) || '/' || replace(acc[i + 1], '-', '')
               || '/' || doc[i + 1] AS doc_url
    FROM n, range(0, CAST(n AS BIGINT)) AS t(i)
)
SELECT cik, pos, form, date, doc_url FROM rows WHERE form IN ('10-K', '10-Q') AND date IS NOT NULL
