SELECT DISTINCT * FROM $stg_web_events WHERE event_timestamp IS NOT NULL
