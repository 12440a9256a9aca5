-- The product dimension.
SELECT * FROM dim_product
