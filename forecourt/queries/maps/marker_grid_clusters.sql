SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_row,
    floor(longitude * cells_per_degree)::INT AS cell_col,
    count(*) AS markers, count(DISTINCT code) AS stations, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree
    FROM (SELECT DISTINCT code, fueltype FROM period_rows) JOIN placed_stations USING (code)
)
GROUP BY ALL
