-- uses: uncensored_archive
SELECT * FROM uncensored_archive
