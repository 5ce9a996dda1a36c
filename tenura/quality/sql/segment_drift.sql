WITH customers AS ${monthly_dim_customers}, shares AS (
    SELECT
        snapshot_month,
        segment_dimension,
        [segment_value] AS boxed_value,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_month, segment_dimension) AS share,
        snapshot_month > min(snapshot_month) OVER () AS is_later
    FROM ${segment_members}
    GROUP BY snapshot_month, segment_dimension, segment_value
), baseline AS (
    SELECT * REPLACE (unnest((SELECT list(DISTINCT snapshot_month) FROM shares WHERE is_later)) AS snapshot_month)
    FROM shares
    WHERE NOT is_later
)
SELECT
    snapshot_month,
    segment_dimension,
    sum(
        (greatest(later.share, 0.0001) - greatest(baseline.share, 0.0001))
        * ln(greatest(later.share, 0.0001) / greatest(baseline.share, 0.0001))
    ) AS stability_index,
    count(*) - count(baseline.share) AS new_values,
    count(*) - count(later.share) AS lost_values
FROM (FROM shares WHERE is_later) AS later FULL JOIN baseline USING (snapshot_month, segment_dimension, boxed_value)
GROUP BY ALL
