-- One row per distinct state of each customer with its validity interval.
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version,
       first_name, last_name, email, phone, birthdate, signup_date, country,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(first_name) OVER p IS NOT DISTINCT FROM first_name
          AND lag(last_name) OVER p IS NOT DISTINCT FROM last_name
          AND lag(email) OVER p IS NOT DISTINCT FROM email
          AND lag(phone) OVER p IS NOT DISTINCT FROM phone
          AND lag(birthdate) OVER p IS NOT DISTINCT FROM birthdate
          AND lag(signup_date) OVER p IS NOT DISTINCT FROM signup_date
          AND lag(country) OVER p IS NOT DISTINCT FROM country AS same,
          row_number() OVER p AS pos
    FROM (
        SELECT id AS customer_id, first_name, last_name, email, phone, birthdate, signup_date, country,
               CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS seq FROM src_customers
        UNION ALL
        SELECT DISTINCT id, first_name, last_name, email, phone, birthdate, signup_date, country, changed_at, change_seq
        FROM customer_updates
    ) s
    WINDOW p AS (PARTITION BY customer_id ORDER BY seq ASC NULLS FIRST)
) t
WHERE pos = 1 OR NOT same
WINDOW w AS (PARTITION BY customer_id ORDER BY seq ASC NULLS FIRST)
