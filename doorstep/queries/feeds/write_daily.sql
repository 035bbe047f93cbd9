SELECT * FROM attempts
