-- Every feed message with its type, its outcome, its report body and its error as JSON text.
WITH parsed AS (
    SELECT make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN json_type(try_cast(message AS JSON)) = 'OBJECT' THEN message::JSON END AS doc
    FROM feed_messages
)
SELECT received_at, coalesce(doc ->> '$.MessageType', '(none)') AS message_type,
    doc -> '$.Message.PositionReport' AS body, (doc -> '$.error')::VARCHAR AS error,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN list_contains(json_keys(doc), 'error') THEN 'feed_error'
        WHEN message_type <> 'PositionReport' THEN 'other_type'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'no_body'
        ELSE 'published'
    END AS outcome
FROM parsed
