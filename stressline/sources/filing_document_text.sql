-- The latest fetch of each document (success, then the longer body, first at equal times); usable if it succeeded.
WITH r AS (
    SELECT DISTINCT doc_url, cik, fetched_at, http_status, html FROM filing_documents
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_url
                                 ORDER BY fetched_at DESC, (http_status = 200) DESC, length(html) DESC) AS rn
    FROM r
)
SELECT doc_url, cik, html FROM ranked WHERE rn = 1 AND http_status = 200
