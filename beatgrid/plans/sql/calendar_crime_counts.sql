-- uses: calendar, facts
SELECT c.*, count(fact_no) AS crimes_count
FROM calendar c LEFT JOIN facts ON fecha = date AND hour = time_range GROUP BY ALL
