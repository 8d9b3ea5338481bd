-- uses: typed
SELECT * FROM typed
