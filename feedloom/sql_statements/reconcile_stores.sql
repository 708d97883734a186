SELECT username, CAST(sum(u) AS BIGINT) AS users_rows, CAST(sum(l) AS BIGINT) AS logins_rows,
       CAST(sum(d) AS BIGINT) AS documents
FROM (
  SELECT username, 1 AS u, 0 AS l, 0 AS d FROM users
  UNION ALL SELECT username, 0, 1, 0 FROM logins
  UNION ALL SELECT login.username, 0, 0, 1 FROM user_information
) AS x
GROUP BY username
