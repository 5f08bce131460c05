-- uses: promised_days
WITH ranges AS (
    SELECT split, if(min(hundredths) = max(hundredths), 50, 0) AS margin, min(hundredths) - margin AS low,
        max(hundredths) + margin - low AS width
    FROM promised_days
    GROUP BY split
), bins AS (
    -- Edges are kept in fifteenths of a hundredth, where they are whole numbers.
    SELECT split, bin_index::INT AS bin_index, 15 * low + bin_index * width AS lower, lower + width AS upper
    FROM (SELECT *, unnest(range(15)) AS bin_index FROM ranges)
)
SELECT bins.split, bin_index, lower / 1500 AS bin_lo, upper / 1500 AS bin_hi, count(hundredths) AS n
FROM bins
LEFT JOIN promised_days ON promised_days.split = bins.split
    AND 15 * hundredths >= lower AND (15 * hundredths < upper OR bin_index = 14)
GROUP BY ALL
