-- uses: delivered_records
WITH candidates AS (
    SELECT *, DATE '0001-01-01' AS exported_on, '' AS file_name, 0 AS file_line FROM raw_users
    UNION ALL
    SELECT try_cast(cell['user_id'] AS BIGINT), cell['email'], try_cast(cell['signup_ts'] AS TIMESTAMP),
           cell['country'], cell['city'], cell['acquisition_channel'], try_cast(cell['is_guest'] AS INT),
           exported_on, file_name, file_line
    FROM delivered_records
    WHERE table_name = 'raw_users' AND is_loaded AND cell['user_id'] IS NOT NULL
), merged AS (
    SELECT * EXCLUDE (exported_on, file_name, file_line)
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_on DESC, file_name DESC, file_line DESC) = 1
)
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM raw_users) THEN 'inserted'
               WHEN user_id IN (SELECT user_id FROM (FROM merged EXCEPT FROM raw_users)) THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM merged
