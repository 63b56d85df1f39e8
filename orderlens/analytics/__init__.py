"""Analytics functions that take DataFrames and return DataFrames or small fitted models."""
