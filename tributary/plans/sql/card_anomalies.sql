-- uses: card_transactions_ingest
SELECT card_number AS card_number_key, card_number,
       arg_max(email_address, ("offset", partition)) FILTER (WHERE email_address IS NOT NULL) AS email_address,
       count(*) AS n_attempts, sum(amount)::DECIMAL(22, 2) AS total_amount,
       list(tx_id ORDER BY "offset", partition) AS tx_ids,
       ws AS start_boundary, ws + INTERVAL 30 SECOND AS end_boundary
FROM (SELECT *, make_timestamp(((floor(epoch(event_time) / 30) * 30) * 1000000)::BIGINT) AS ws
      FROM card_transactions_ingest WHERE card_number IS NOT NULL)
GROUP BY card_number, ws
HAVING count(*) >= 3
