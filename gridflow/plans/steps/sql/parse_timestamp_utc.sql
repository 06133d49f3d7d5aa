SELECT record_id, utc_time, datetime IS NOT NULL AND utc_time IS NULL AS rejected
FROM typed JOIN reading_text USING (record_id)
