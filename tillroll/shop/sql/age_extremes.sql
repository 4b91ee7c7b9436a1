WITH known AS (
    SELECT first_name, last_name, gender, age FROM web_users WHERE gender IN ('F', 'M')
)
SELECT *, 'youngest' AS tag FROM known QUALIFY age = min(age) OVER (PARTITION BY gender)
UNION ALL
SELECT *, 'oldest' FROM known QUALIFY age = max(age) OVER (PARTITION BY gender)
