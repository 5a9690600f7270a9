-- Distance from each point to its nearest other point.
SELECT a.point_id, min(sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))) AS distance FROM points a JOIN points b ON a.point_id <> b.point_id GROUP BY a.point_id
