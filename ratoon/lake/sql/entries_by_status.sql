-- The entries of one snapshot and their orders, by status, read straight from the JSON.
SELECT
    CAST(get_json_object(json_field, '$.status') AS INT) AS status,
    COUNT(*) AS entries,
    COUNT(DISTINCT get_json_object(json_field, '$.work_order_id')) AS work_orders
FROM farm_work_order_entries
WHERE extract_date = :day
GROUP BY 1
