SELECT * FROM attempts WHERE attempt_date BETWEEN DATE '2022-10-01' AND DATE '2022-12-31'
