-- uses: resumed_bars
SELECT * FROM resumed_bars
