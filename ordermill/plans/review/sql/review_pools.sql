-- uses: complete_review_rows
SELECT unnest(if(split = 'train', ['train', 'val', 'test'], ['test'])) AS reader,
    purchase_ts, primary_seller_id, primary_category, review_score AS score
FROM complete_review_rows
WHERE split <> 'test'
