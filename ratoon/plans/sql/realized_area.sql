SELECT entry.work_order_id, line.cell_agr_id, SUM(line.total_area) AS realized_area
FROM cell_entries line
JOIN work_order_entries entry ON entry.id = line.work_order_entry_id
GROUP BY entry.work_order_id, line.cell_agr_id
-- The area worked per order and cell. Lines without an entry drop out.
