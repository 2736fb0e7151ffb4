-- uses: range_reads, momentum_reads, persistence_reads, baseline_reads, caution_reads
SELECT series_id, board_id, segment, metric, value IS NOT NULL AS has_data, period_start, value,
       signal, range_tone, previous_change, seasonal_change, momentum_tone, streak,
       persistence_tone, shift, baseline_tone, nullif(caution_code, 'no_data') AS caution_code,
       len([tone FOR tone IN [range_tone, momentum_tone, persistence_tone, baseline_tone]
            IF tone = 'risk'])::INT AS risk_count
FROM metric_series
JOIN range_reads USING (series_id)
JOIN momentum_reads USING (series_id)
JOIN persistence_reads USING (series_id)
JOIN baseline_reads USING (series_id)
JOIN caution_reads USING (series_id)
