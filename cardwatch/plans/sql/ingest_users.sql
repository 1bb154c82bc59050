SELECT * FROM users_clean
