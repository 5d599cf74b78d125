SELECT email_address, split_part(email_address, '@', 1) AS user_name
FROM (SELECT DISTINCT email_address FROM card_transactions WHERE email_address IS NOT NULL)
