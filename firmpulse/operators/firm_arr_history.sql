WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY firm_id, start_date ORDER BY signed_at DESC, contract_id DESC) AS rn
    FROM firm_contracts WHERE plan = 'paid'
), k AS (SELECT * FROM w WHERE rn = 1)
SELECT CAST(firm_id AS VARCHAR) AS firm_id, start_date, contract_id, end_date, arr_in_thousands,
       lag(arr_in_thousands) OVER (PARTITION BY firm_id ORDER BY start_date) AS prev_arr_in_thousands,
       arr_in_thousands - lag(arr_in_thousands) OVER (PARTITION BY firm_id ORDER BY start_date) AS arr_change
FROM k
