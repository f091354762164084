-- uses: snapshot_companies
SELECT * FROM snapshot_companies
