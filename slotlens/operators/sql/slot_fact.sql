WITH {views}
SELECT * FROM fact
