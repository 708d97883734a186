SELECT decode(value) AS line FROM person_log WHERE value IS NOT NULL
