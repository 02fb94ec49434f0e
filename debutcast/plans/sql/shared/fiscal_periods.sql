-- Sixty years of 4-4-5 periods around the year that starts on 2025-02-03.
fiscal_periods AS (
    SELECT DATE '2025-02-03' + 364 * years::INT AS year_start, year(year_start)::INT AS fiscal_year,
           number::INT AS period_number, (12 * years + number)::INT AS period_index,
           year_start + 7 * [0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47][number] AS first_day,
           if(number % 3 = 0, 5, 4) AS weeks, first_day + 7 * weeks - 1 AS last_day
    FROM range(-30, 30) AS y(years), range(1, 13) AS p(number)
)
