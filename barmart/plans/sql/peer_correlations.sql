SELECT * FROM correlations
