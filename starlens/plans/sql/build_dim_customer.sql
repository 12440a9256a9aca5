-- The customer dimension, clean profile.
SELECT * FROM dim_customer
