-- uses: tick_scores
SELECT tick_id, window_name, is_late, late_ticks, zscore_price FROM tick_scores WHERE is_late OR late_ticks > 0
