-- with: user_firm_membership, observed_months
SELECT m.user_id, m.firm_id, o.month
FROM user_firm_membership m CROSS JOIN observed_months o
