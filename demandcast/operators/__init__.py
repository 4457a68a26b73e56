"""DataFrame-to-DataFrame operators of the forecasting and policy jobs."""
