-- The 25 vertices with the most edge ends.
WITH e AS (@include(multigraph_edges)),
d AS (SELECT name, count(*) AS degree FROM (SELECT src AS name FROM e UNION ALL SELECT dst FROM e) GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, name) AS INTEGER) AS rank, name, degree,
       degree / (2.0 * (SELECT count(*) FROM e)) AS share
FROM d ORDER BY degree DESC, name LIMIT 25
