-- uses: facts
SELECT month(fecha)::INTEGER AS month, count(*) AS crimes_amount, avg(count(*)) OVER () - count(*) AS difference
FROM facts GROUP BY 1
