-- uses: listings
SELECT security_id, exchange_id, symbol, name, listed_on, delisted_on FROM listings
