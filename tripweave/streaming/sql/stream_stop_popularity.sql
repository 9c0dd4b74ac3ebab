-- uses: fct_stop_popularity
SELECT * FROM fct_stop_popularity
