WITH seed_metals(symbol, metal_name, asset_class, unit, price_source) AS (VALUES
  ('XAU', 'Gold', 'Precious', 'troy oz', 'LBMA'), ('XAG', 'Silver', 'Precious', 'troy oz', 'LBMA'),
  ('XPT', 'Platinum', 'Precious', 'troy oz', 'LBMA'), ('XPD', 'Palladium', 'Precious', 'troy oz', 'LBMA'),
  ('HG', 'Copper', 'Base', 'lbs', 'LME'), ('AL', 'Aluminium', 'Base', 'MT', 'LME'),
  ('ZN', 'Zinc', 'Base', 'MT', 'LME'), ('NI', 'Nickel', 'Base', 'MT', 'LME')),
seed_books(book_id, desk, book_type) AS (VALUES
  ('PM-PROP-01', 'Precious Metals', 'Prop'), ('PM-HEDGE-01', 'Precious Metals', 'Hedge'),
  ('PM-CLIENT-01', 'Precious Metals', 'Client'), ('BM-PROP-01', 'Base Metals', 'Prop'),
  ('BM-HEDGE-01', 'Base Metals', 'Hedge'), ('BM-CLIENT-01', 'Base Metals', 'Client')),
m AS (SELECT symbol, metal_name, asset_class, unit, price_source FROM metals
      UNION ALL SELECT * FROM seed_metals s WHERE NOT EXISTS (SELECT 1 FROM metals x WHERE x.symbol = s.symbol)),
b AS (SELECT book_id, desk, book_type FROM books
      UNION ALL SELECT * FROM seed_books s WHERE NOT EXISTS (SELECT 1 FROM books x WHERE x.book_id = s.book_id))
SELECT 'metals' AS dimension, symbol AS key, metal_name AS name, asset_class AS category, unit, price_source AS source
FROM m
UNION ALL
SELECT 'books', book_id, desk, book_type, NULL, NULL FROM b
