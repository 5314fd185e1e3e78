-- One bar per (ticker, trade_date): the latest load wins, ties to the larger bar_id.
WITH b AS (
    SELECT upper(trim(ticker)) AS t, trade_date, open, high, low, close, volume, bar_id, loaded_at
    FROM price_bars
    WHERE upper(trim(ticker)) <> ''
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY t, trade_date ORDER BY loaded_at DESC, bar_id DESC) AS rn,
           count(*) OVER (PARTITION BY t, trade_date) AS n
    FROM b
)
SELECT t AS ticker, trade_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, bar_id, loaded_at, n AS n_deliveries
FROM r
WHERE rn = 1
