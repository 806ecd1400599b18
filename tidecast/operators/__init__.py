"""DataFrame operators: panel, features, forecasters, backtests, corrections."""
