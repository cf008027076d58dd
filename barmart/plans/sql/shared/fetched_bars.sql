SELECT * EXCLUDE (position) FROM numbered_bars
