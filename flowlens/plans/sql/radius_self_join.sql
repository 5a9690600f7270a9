-- All pairs of different points within 1e-4.
SELECT a.point_id AS a_id, b.point_id AS b_id, sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
FROM points a JOIN points b ON a.point_id < b.point_id WHERE sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) <= 1e-4
