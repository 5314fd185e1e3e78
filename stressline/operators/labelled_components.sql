-- Display labels: fixed names for the ten components, title case for any other key.
WITH k AS (
    SELECT unnest(['capital_flow', 'revenue_reality', 'model_economics', 'narrative', 'macro_liquidity',
                   'dispersion', 'crowding', 'volatility', 'pricing_pressure', 'expectation_load']) AS component
    UNION
    SELECT component FROM component_weights
)
SELECT component,
       CASE component
           WHEN 'capital_flow' THEN 'Capital Flow'
           WHEN 'revenue_reality' THEN 'Revenue Reality'
           WHEN 'model_economics' THEN 'Model Economics'
           WHEN 'narrative' THEN 'Narrative'
           WHEN 'macro_liquidity' THEN 'Macro Liquidity'
           WHEN 'dispersion' THEN 'Dispersion'
           WHEN 'crowding' THEN 'Crowding'
           WHEN 'volatility' THEN 'Volatility'
           WHEN 'pricing_pressure' THEN 'Pricing Pressure'
           WHEN 'expectation_load' THEN 'Expectation Load'
           ELSE array_to_string(list_transform(string_split(replace(component, '_', ' '), ' '),
                                               lambda w: upper(w[1]) || lower(w[2:])), ' ')
       END AS label
FROM k
