SELECT * EXCLUDE (visit_number) FROM $web_visits
