-- One row per valuation row and ratio.
-- uses: history
SELECT * FROM history UNPIVOT INCLUDE NULLS (value FOR metric IN (pb, ps, pe, pcf))
