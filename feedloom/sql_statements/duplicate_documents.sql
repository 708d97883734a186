SELECT login.uuid AS uuid, count(*) AS copies, min(_id) AS first_id,
       count(DISTINCT login.username) AS distinct_usernames
FROM user_information
WHERE login.uuid IS NOT NULL
GROUP BY login.uuid
HAVING count(*) > 1
