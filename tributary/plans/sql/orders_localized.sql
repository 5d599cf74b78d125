-- uses: order_events
SELECT id,
       CASE make WHEN 'GMC' THEN 'General Motors' WHEN 'Ford' THEN 'Ford Motor Company' ELSE make END AS fabricante,
       customer_id AS cliente_id, order_total_usd AS valor_total_usd, model AS modelo,
       delivery_city AS ciudad_entrega, delivery_company AS empresa_entrega,
       CREATE_TS AS fecha_creacion, UPDATE_TS AS fecha_actualizacion,
       CASE
         WHEN regexp_matches(CREATE_TS, '\d{2}/\d{2}/\d{4}')
           THEN try_strptime(regexp_extract(CREATE_TS, '\d{2}/\d{2}/\d{4}'), '%d/%m/%Y')::DATE
         WHEN regexp_matches(CREATE_TS, '\d{2}/\d{2}/\d{2}')
           THEN try_strptime('20' || regexp_extract(CREATE_TS, '(\d{2})/(\d{2})/(\d{2})', 3) || '-'
                             || regexp_extract(CREATE_TS, '(\d{2})/(\d{2})/(\d{2})', 2) || '-'
                             || regexp_extract(CREATE_TS, '(\d{2})/(\d{2})/(\d{2})', 1), '%Y-%m-%d')::DATE
         WHEN regexp_matches(CREATE_TS, '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(regexp_extract(CREATE_TS, '\d{4}-\d{2}-\d{2}'), '%Y-%m-%d')::DATE
       END AS date,
       "offset"
FROM order_events
