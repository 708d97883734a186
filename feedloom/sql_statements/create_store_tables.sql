SELECT * FROM (VALUES
  ('users', 1, 'id', 'bigint', CAST(NULL AS INTEGER)),
  ('users', 2, 'gender', 'varchar', 10),
  ('users', 3, 'first_name', 'varchar', 100),
  ('users', 4, 'last_name', 'varchar', 100),
  ('users', 5, 'title', 'varchar', 50),
  ('users', 6, 'email', 'varchar', 255),
  ('users', 7, 'username', 'varchar', 100),
  ('addresses', 1, 'id', 'bigint', NULL),
  ('addresses', 2, 'street_name', 'varchar', 255),
  ('addresses', 3, 'street_number', 'varchar', 50),
  ('addresses', 4, 'city', 'varchar', 100),
  ('addresses', 5, 'state', 'varchar', 100),
  ('addresses', 6, 'country', 'varchar', 100),
  ('addresses', 7, 'postcode', 'varchar', 20),
  ('logins', 1, 'id', 'bigint', NULL),
  ('logins', 2, 'username', 'varchar', 100),
  ('contacts', 1, 'id', 'bigint', NULL),
  ('contacts', 2, 'phone', 'varchar', 50),
  ('contacts', 3, 'cell', 'varchar', 50)
) AS t(table_name, "position", column_name, data_type, max_length)
