WITH upstreams AS $stored_upstreams SELECT * FROM $older_than_upstreams
