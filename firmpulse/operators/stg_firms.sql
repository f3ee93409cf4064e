-- Standardised firms: id as text, renamed columns, ARR in thousands unchanged.
SELECT CAST(id AS VARCHAR) AS firm_id,
       created AS created_date,
       firm_size,
       arr_in_thousands AS arr_in_thousands_usd
FROM firms
