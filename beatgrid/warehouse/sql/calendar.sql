SELECT row_number() OVER (ORDER BY t) AS date_key, hour(t)::INTEGER AS time_range, t::DATE AS date,
       day(t)::INTEGER AS daynbmonth, month(t)::INTEGER AS month, rpad(monthname(t), 9, ' ') AS month_name,
       isodow(t)::INTEGER AS daynbweek, rpad(dayname(t), 9, ' ') AS daynameweek, isodow(t) > 5 AS is_weekend,
       year(t)::INTEGER AS year
FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR) hours(t)
