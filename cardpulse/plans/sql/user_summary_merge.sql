-- uses: user_summary
SELECT * FROM user_summary
