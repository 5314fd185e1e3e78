-- Each basket's distinct cleaned tickers, the role of their first listing and their order.
WITH b AS (
    SELECT basket_id, upper(trim(ticker)) AS ticker, role, list_pos FROM baskets
), g AS (
    SELECT basket_id, ticker, min(list_pos) AS first_pos, arg_min(role, list_pos) AS role
    FROM b GROUP BY basket_id, ticker
)
SELECT basket_id, ticker, role, CAST(first_pos AS INTEGER) AS first_pos,
       CAST(row_number() OVER (PARTITION BY basket_id ORDER BY first_pos) AS INTEGER) AS ord
FROM g
