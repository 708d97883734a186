SELECT id,
       bool_or(t = 'users') AS in_users,
       bool_or(t = 'addresses') AS in_addresses,
       bool_or(t = 'logins') AS in_logins,
       bool_or(t = 'contacts') AS in_contacts
FROM (
  SELECT id, 'users' AS t FROM users
  UNION ALL SELECT id, 'addresses' FROM addresses
  UNION ALL SELECT id, 'logins' FROM logins
  UNION ALL SELECT id, 'contacts' FROM contacts
) AS ids
GROUP BY id
HAVING count(DISTINCT t) < 4
