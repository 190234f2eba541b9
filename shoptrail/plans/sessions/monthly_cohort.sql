-- uses: sessions_with_users
SELECT * FROM sessions_with_users WHERE age BETWEEN 20 AND 50
