SELECT u.id, u.gender, u.first_name, u.last_name, u.title, u.email, u.username,
       a.street_name, a.street_number, a.city, a.state, a.country, a.postcode,
       l.username AS login_username, c.phone, c.cell
FROM users AS u
JOIN addresses AS a ON a.id = u.id
JOIN logins AS l ON l.id = u.id
JOIN contacts AS c ON c.id = u.id
