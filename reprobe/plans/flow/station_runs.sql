-- The runs that name their model and station.
-- uses: ordered_runs
SELECT * FROM ordered_runs WHERE model NOT IN ('', 'null') AND testcode NOT IN ('', 'null')
