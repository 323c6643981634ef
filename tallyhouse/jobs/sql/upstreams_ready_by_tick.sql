WITH upstreams AS (SELECT *, 10 AS width FROM $direct_upstreams) SELECT * FROM $readiness
