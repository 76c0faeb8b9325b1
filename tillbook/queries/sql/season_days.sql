-- Each day of the default range, once under its own period and once under the range's.
SELECT day::DATE AS order_date, unnest([strftime(day, '%Y-%m-%d'), '2024-10-19To2024-12-15']) AS period
FROM generate_series(DATE '2024-10-19', DATE '2024-12-15', INTERVAL 1 DAY) days(day)
