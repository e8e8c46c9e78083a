-- uses: copies
SELECT * FROM copies WHERE precedence = 1
