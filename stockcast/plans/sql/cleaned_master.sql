-- The master rows that cleaning keeps.
SELECT * EXCLUDE (verdict, adjusted) FROM {validate_products} WHERE verdict = 'kept'
