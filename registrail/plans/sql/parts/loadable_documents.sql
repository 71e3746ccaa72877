-- The loadable rows in `docs`, typed and ready to compare.
WITH subjects AS (FROM @parts/typed_documents WHERE verdict = 'loadable')
FROM @parts/compared
