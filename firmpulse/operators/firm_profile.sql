-- with: stg_firms
-- Tenure: calendar-month boundaries from creation to the reporting date 2024-06-20.
SELECT firm_id, firm_size, arr_in_thousands_usd, created_date,
       CAST((year(DATE '2024-06-20') - year(created_date)) * 12 + month(DATE '2024-06-20') - month(created_date) AS BIGINT) AS tenure_months
FROM stg_firms
