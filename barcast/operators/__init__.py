"""DataFrame-to-DataFrame operators of the forecasting job."""
