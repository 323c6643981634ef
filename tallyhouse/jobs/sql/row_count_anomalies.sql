SELECT update_id, dataset_id, updated_at, row_count,
    quantile_disc(row_count, 0.5) OVER recent AS usual_count,
    CASE
        WHEN row_count::HUGEINT * 2 < usual_count THEN 'drop'
        WHEN row_count > usual_count::HUGEINT * 2 THEN 'jump'
    END AS anomaly
FROM dataset_updates
WHERE row_count IS NOT NULL
WINDOW recent AS (
    PARTITION BY dataset_id ORDER BY updated_at, update_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 5 AND anomaly IS NOT NULL
