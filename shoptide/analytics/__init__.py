"""Analytics functions that transform event DataFrames into result DataFrames."""
