-- How the tables are stored changes no row.
SELECT * FROM wide
