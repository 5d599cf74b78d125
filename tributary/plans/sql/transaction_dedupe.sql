SELECT tx_id, email_address, card_number, "timestamp", amount, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY "offset", partition) AS rn
      FROM card_transactions WHERE tx_id IS NOT NULL)
WHERE rn = 1
