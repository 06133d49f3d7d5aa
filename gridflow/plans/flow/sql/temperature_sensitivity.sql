SELECT grid_id, count(*) AS days,
    CASE WHEN count(DISTINCT temp) > 1 THEN regr_slope(level, temp) END AS slope,
    CASE WHEN count(DISTINCT temp) > 1 THEN regr_intercept(level, temp) END AS intercept,
    CASE WHEN count(DISTINCT temp) > 1 AND count(DISTINCT level) > 1 THEN corr(level, temp) END AS correlation
FROM daily JOIN weather USING (reading_date) WHERE temp IS NOT NULL GROUP BY grid_id HAVING count(*) >= 10
