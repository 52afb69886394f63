-- uses: joined_feeds
SELECT * FROM joined_feeds
