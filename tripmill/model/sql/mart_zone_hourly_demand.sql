-- uses: demand_by_scope
SELECT * EXCLUDE (scope) FROM demand_by_scope WHERE scope = 'all'
