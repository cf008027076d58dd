SELECT * FROM deliveries WHERE date IS NOT NULL AND close IS NOT NULL AND volume > 0
