SELECT * FROM card_lifetime
