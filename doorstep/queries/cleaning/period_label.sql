SELECT strftime(min(attempt_date), '%Y_%m') AS first_month,
       strftime(max(attempt_date), '%Y_%m') AS last_month,
       first_month || '_to_' || last_month AS month_span
FROM attempts
