-- with: user_engagement
SELECT * FROM user_engagement
