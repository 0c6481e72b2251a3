-- uses: product_leaderboard
SELECT * FROM product_leaderboard
