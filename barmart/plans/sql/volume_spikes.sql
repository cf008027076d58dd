SELECT ticker, date, volume,
       median(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
           AS median_volume,
       volume / median_volume AS volume_ratio
FROM steps
QUALIFY bar_no > 20 AND volume >= 3 * median_volume
