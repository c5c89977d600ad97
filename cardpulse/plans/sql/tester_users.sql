-- uses: testers
SELECT user_id, email FROM testers
