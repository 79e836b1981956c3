-- uses: placed_scores
SELECT * FROM placed_scores WHERE isfinite(zscore_price)
