-- uses: review_numbers
WITH train AS (
    SELECT * FROM review_numbers WHERE split = 'train'
), sorted AS (
    SELECT feature, count(*) AS n, list(x ORDER BY x) AS ascending, list(DISTINCT x) AS different
    FROM train
    GROUP BY feature
), cuts AS (
    SELECT feature, n, if(len(different) <= 10, different, [ascending[(k * n + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM sorted
), cells AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < x]) AS bin, review_score, count(*) / min(n) AS p
    FROM train JOIN cuts USING (feature)
    GROUP BY ALL
), terms AS (
    SELECT feature, bin,
        p * ln(p / (sum(p) OVER (PARTITION BY feature, bin) * sum(p) OVER (PARTITION BY feature, review_score))) AS term
    FROM cells
)
SELECT feature, count(DISTINCT bin)::INT AS n_bins, greatest(sum(term), 0) AS mutual_info
FROM terms
GROUP BY feature
