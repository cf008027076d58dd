SELECT * FROM fetched_bars
