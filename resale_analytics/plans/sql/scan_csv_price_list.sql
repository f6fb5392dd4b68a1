-- The price list as it reads back from CSV: empty text becomes null.
SELECT nullif(id, '') AS id, price_resale, price_origin, price_offer, nullif(state, '') AS state FROM price_list
