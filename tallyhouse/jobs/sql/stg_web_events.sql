SELECT * EXCLUDE (event_timestamp, happened), happened AS event_timestamp FROM $events_with_time
