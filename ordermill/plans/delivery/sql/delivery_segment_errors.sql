-- uses: promised_days
WITH labelled AS (
    SELECT split, hundredths, intra_state::TEXT AS intra_state, bulky_flag::TEXT AS bulky_flag, distance_km_bucket,
        primary_category, seller_region, order_value_bucket
    FROM promised_days
)
SELECT split, dimension, segment, count(*) AS n, sum(abs(hundredths)) / (100 * n) AS mae,
    (row_number() OVER (PARTITION BY split, dimension ORDER BY mae DESC, segment))::INT AS worst_rank
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (split, hundredths)) INTO NAME dimension VALUE segment)
GROUP BY split, dimension, segment
QUALIFY worst_rank <= 8
