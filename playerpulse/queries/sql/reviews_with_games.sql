SELECT * FROM reviews JOIN games USING (appid)
