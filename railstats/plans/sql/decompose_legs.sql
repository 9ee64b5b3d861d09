-- uses: legs
SELECT * FROM decomposed
