-- uses: ratios
SELECT * FROM ratios WHERE value > 0
