"""Analytics on the warehouse's bars.

Unless documented otherwise, functions in this package expect ``bars`` to have one row per ticker and date, as
returned by ``barmart.operators.bars.get_current_bars``.
"""
