SELECT * FROM positions
