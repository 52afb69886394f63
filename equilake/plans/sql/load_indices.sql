-- uses: catalogue
SELECT index_id, name, kind FROM catalogue
