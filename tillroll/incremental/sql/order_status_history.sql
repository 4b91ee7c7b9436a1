WITH loads AS (
    SELECT order_id, loaded_at, max(status) AS status FROM web_orders GROUP BY ALL
), openings AS (
    FROM loads
    WINDOW in_order AS (PARTITION BY order_id ORDER BY loaded_at)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT order_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, status,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY order_id ORDER BY loaded_at)
