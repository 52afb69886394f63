-- uses: listings
SELECT security_id, listed_on, delisted_on FROM listings
