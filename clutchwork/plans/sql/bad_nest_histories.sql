-- uses: audited_visits, bad_nests
SELECT v.* FROM audited_visits AS v JOIN bad_nests AS b ON v.nest IS NOT DISTINCT FROM b.nest
