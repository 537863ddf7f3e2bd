SELECT max(date) AS latest_data_date, count(*) AS total_records,
    count(DISTINCT quote) AS number_of_currencies
FROM clean
