WITH {views}
SELECT * FROM clean
