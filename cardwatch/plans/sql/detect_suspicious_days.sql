SELECT * FROM flagged
