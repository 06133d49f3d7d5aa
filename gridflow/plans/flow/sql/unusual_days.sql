SELECT grid_id, reading_date, level, median_level, spread, 0.6745 * (level - median_level) / spread AS score
FROM daily
JOIN (SELECT grid_id, median(level) AS median_level, mad(level) AS spread FROM daily GROUP BY ALL HAVING count(*) >= 14)
    USING (grid_id)
WHERE spread >= 0.000001 AND abs(score) > 3.5
