-- Month starts 2023-01-01 .. 2024-06-01; brute force over every (month, contract) pair.
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY firm_id, start_date ORDER BY signed_at DESC, contract_id DESC) AS rn
    FROM firm_contracts WHERE plan = 'paid'
), k AS (SELECT * FROM w WHERE rn = 1),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2024-06-02', INTERVAL 1 MONTH) t(m)),
c AS (
    SELECT k.firm_id, months.month, k.contract_id, k.arr_in_thousands,
           row_number() OVER (PARTITION BY k.firm_id, months.month ORDER BY k.start_date DESC, k.contract_id DESC) AS rn
    FROM months JOIN k ON k.start_date <= months.month AND (k.end_date IS NULL OR k.end_date >= months.month)
)
SELECT CAST(firm_id AS VARCHAR) AS firm_id, month, contract_id, arr_in_thousands FROM c WHERE rn = 1
