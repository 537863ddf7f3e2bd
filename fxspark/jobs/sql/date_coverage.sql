SELECT min(date) AS first_date, max(date) AS latest_date FROM clean
