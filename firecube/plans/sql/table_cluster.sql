-- A clustered layout keeps exactly the rows of the fire fact.
SELECT * FROM fct_queimada
