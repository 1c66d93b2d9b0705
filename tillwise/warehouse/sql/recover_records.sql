WITH times AS (
    SELECT DISTINCT 'raw_orders' AS source, order_id, revision AS seq, purchased_at AS original,
           trim(purchased_at, E' \t\r\n') AS bare
    FROM raw_orders
    WHERE (length(purchased_at) = 19 AND try_cast(purchased_at AS TIMESTAMP)::VARCHAR = purchased_at) IS NOT TRUE
), evidence AS (
    SELECT bool_or(bare[1:2] > '12') AS day_first, bool_or(bare[4:5] > '12') AS month_first
    FROM times WHERE regexp_matches(bare, '^\d\d/\d\d/\d{4}')
), ordered AS (
    SELECT *, (SELECT if(day_first, 'day_first', 'month_first') FROM evidence WHERE day_first <> month_first)
                  AS date_order
    FROM times
), dated AS (
    SELECT *, regexp_matches(bare, '^\d\d/\d\d/\d{4}') AND date_order IS NOT NULL AS slashed,
           if(date_order = 'day_first', bare[4:5] || '-' || bare[1:2], bare[1:2] || '-' || bare[4:5]) AS month_day,
           if(slashed, bare[7:10] || '-' || month_day, bare[1:10]) AS day, bare[11:] AS clock
    FROM ordered
), mended_times AS (
    SELECT *, day || CASE length(clock) WHEN 0 THEN ' 00:00:00' WHEN 6 THEN replace(clock, 'T', ' ') || ':00'
                     ELSE replace(clock, 'T', ' ') END AS text,
           length(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR = text AS is_mended,
           concat_ws(',', if(bare <> original, 'padding', NULL), if(slashed, date_order, NULL),
                     if(clock LIKE 'T%', 'iso_separator', NULL),
                     CASE length(clock) WHEN 0 THEN 'no_time' WHEN 6 THEN 'no_seconds' END) AS applied
    FROM dated
), amounts AS (
    SELECT *, trim(original, E' \t\r\n') AS bare FROM (
        SELECT 'raw_payments' AS source, order_id, payment_seq AS seq, payment_value AS original FROM raw_payments
        UNION SELECT 'raw_order_items', order_id, line_no, price FROM raw_order_items
    ) WHERE regexp_full_match(original, '-?\d{1,12}(\.\d{1,2})?') IS NOT TRUE
), mended_amounts AS (
    SELECT *, regexp_extract(replace(replace(bare, '¤', ''), ',', '.'), '-?\d+(\.\d{1,2})?') AS text,
           regexp_full_match(bare, '-?¤?\d{1,12}([.,]\d{1,2}|\.\d\d00+)?') AS is_mended,
           concat_ws(',', if(bare <> original, 'padding', NULL), if(bare LIKE '%¤%', 'currency_sign', NULL),
                     if(bare LIKE '%,%', 'decimal_comma', NULL),
                     if(bare LIKE '%.___%', 'surplus_zeros', NULL)) AS applied
    FROM amounts
)
SELECT source, order_id, seq, original, if(is_mended, text, NULL) AS repaired, if(is_mended, applied, NULL) AS rules
FROM (SELECT * FROM mended_times UNION ALL BY NAME SELECT * FROM mended_amounts)
