-- uses: resumed_forecasts
SELECT * FROM resumed_forecasts
