"""tidecast: hierarchical daily demand forecasting as Spark DataFrame jobs.

Raw sales lines become a dense option-by-day history; from it the library
derives calendar, price, lag and rolling features, forecasts every series
with statistical, tree and top-down models, backtests them over rolling
origins, blends and corrects the forecasts and reports accuracy.
"""
