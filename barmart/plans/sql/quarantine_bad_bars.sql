SELECT bar_id, ticker, date, concat_ws(',',
    CASE WHEN ticker IS NULL OR date IS NULL OR open + high + low + close + volume IS NULL THEN 'missing_value' END,
    CASE WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 THEN 'negative_price' END,
    CASE WHEN volume <= 0 THEN 'no_volume' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)
         THEN 'outside_range' END,
    CASE WHEN daily_return NOT BETWEEN -50 AND 50 THEN 'return_range' END,
    CASE WHEN date IS NOT NULL AND session_date IS NULL THEN 'not_a_session' END) AS reasons
FROM deliveries LEFT JOIN trading_days ON date = session_date
WHERE reasons <> ''
