SELECT day::DATE AS full_date, concat(year(day), '-Q', quarter(day)) AS quarter_year
FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) AS days(day)
