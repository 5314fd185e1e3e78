-- Per-ticker validation counts of the bar feed.
WITH b AS (
    SELECT upper(trim(ticker)) AS t, ticker AS raw, trade_date, close, loaded_at FROM price_bars
), d AS (
    SELECT t, trade_date, count(*) AS n,
           count(DISTINCT close) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS nd
    FROM b GROUP BY t, trade_date
), dd AS (
    SELECT t, count(*) FILTER (WHERE n > 1) AS n_redelivered, count(*) FILTER (WHERE nd > 1) AS n_corrected
    FROM d GROUP BY t
), r AS (
    SELECT t,
           count(*) AS n_rows,
           count(DISTINCT trade_date) AS n_days,
           count(*) FILTER (WHERE close IS NULL) AS n_null_close,
           count(*) FILTER (WHERE isnan(close)) AS n_nan_close,
           count(*) FILTER (WHERE close <= 0) AS n_nonpositive_close,
           count(*) FILTER (WHERE loaded_at > CAST(trade_date AS TIMESTAMPTZ) + INTERVAL 3 DAY) AS n_late,
           count(*) FILTER (WHERE dayofweek(trade_date) IN (0, 6)) AS n_weekend,
           count(DISTINCT raw) AS n_raw_variants
    FROM b GROUP BY t
)
SELECT r.t AS ticker, n_rows, n_days, n_redelivered, n_corrected, n_null_close, n_nan_close,
       n_nonpositive_close, n_late, n_weekend, n_raw_variants
FROM r JOIN dd USING (t)
