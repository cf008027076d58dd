SELECT * FROM landed_bars
