SELECT tx_id, email_address, card_number, amount, event_time, partition, "offset"
FROM (SELECT *, try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM (SELECT DISTINCT ON (partition, "offset") * FROM card_transactions))
WHERE event_time IS NOT NULL
