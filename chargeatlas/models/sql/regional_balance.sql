WITH supply AS (FROM regional_supply)
SELECT * FROM ${balance_of_supply}
