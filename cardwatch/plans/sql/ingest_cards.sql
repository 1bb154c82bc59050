SELECT * FROM cards_clean
