WITH upstreams AS $direct_upstreams SELECT * FROM $older_than_upstreams
