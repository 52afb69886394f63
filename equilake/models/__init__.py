"""Models trained on the feeds. Forecasting models train on earlier data and score later data."""
