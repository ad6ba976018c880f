"""DataFrame operators of the backtest."""
