-- The curated rows, ready to compare.
WITH subjects AS (FROM businesses)
FROM @parts/compared
