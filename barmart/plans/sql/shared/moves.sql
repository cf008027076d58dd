SELECT *, greatest(-0.1::DOUBLE, least(0.1::DOUBLE, simple_return)) AS capped FROM steps WHERE bar_no > 1
