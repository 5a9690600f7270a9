-- Points with no other point within 1e-4.
SELECT a.point_id FROM points a JOIN points b ON sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) <= 1e-4 GROUP BY a.point_id HAVING count(*) = 1
