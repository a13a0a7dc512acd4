-- The orders that were open in each snapshot of a range of dates.
SELECT extract_date, id, code, opening_date, team_id
FROM farm_work_order
WHERE extract_date BETWEEN :first_day AND :last_day
  AND status = 1
