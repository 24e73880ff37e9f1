"""Market time-series analytics and return forecasting on Spark DataFrames."""
