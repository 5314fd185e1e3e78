-- One value per (series, date) from each series' latest download; the last repeat of a date wins.
WITH latest AS (
    SELECT series_name, max(fetched_at) AS f FROM macro_payloads GROUP BY series_name
), chosen AS (
    SELECT DISTINCT p.series_name, p.content
    FROM macro_payloads p JOIN latest l ON p.series_name = l.series_name AND p.fetched_at = l.f
    WHERE json_valid(p.content)
), obs AS (
    SELECT series_name, json_extract(content, '$.observations[*]') AS arr FROM chosen
), items AS (
    SELECT series_name, unnest(arr) AS o, generate_subscripts(arr, 1) AS i FROM obs
), cells AS (
    SELECT series_name, i,
           try_cast(trim(json_extract_string(o, '$.date')) AS DATE) AS d,
           try_cast(trim(json_extract_string(o, '$.value')) AS DOUBLE) AS v
    FROM items
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_name, d ORDER BY i DESC) AS rn FROM cells WHERE d IS NOT NULL
)
SELECT series_name AS series, d AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM ranked WHERE rn = 1
