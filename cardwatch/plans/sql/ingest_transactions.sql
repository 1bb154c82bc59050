SELECT * FROM valid_transactions
