-- uses: scoped_visits, visit_treatments
SELECT v.*, coalesce(COLUMNS(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']), 0)
FROM scoped_visits AS v JOIN visit_treatments USING (seq)
