-- Issue badges per real product, or CLEAN.
SELECT product_sk, product_id,
       CASE WHEN len(flags) = 0 THEN ['CLEAN'] ELSE flags END AS flags
FROM (
    SELECT product_sk, product_id, list_filter([
        CASE WHEN list_price IS NULL THEN 'NULL price' WHEN list_price < 0 THEN 'NEG price' WHEN list_price = 0 THEN 'ZERO price' END,
        CASE WHEN stock < 0 THEN 'NEG stock' END,
        CASE WHEN sku IS NULL OR sku = '' THEN 'NULL sku' END,
        CASE WHEN name IS NULL OR name = '' THEN 'NULL name' END], lambda x: x IS NOT NULL) AS flags
    FROM dim_product WHERE product_sk <> 0
)
