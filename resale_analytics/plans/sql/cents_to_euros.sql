-- Price-list cents as euros, two decimals half-to-even.
SELECT id, round_even(price_resale / 100.0, 2) AS resale_eur, round_even(price_origin / 100.0, 2) AS origin_eur,
       round_even(price_offer / 100.0, 2) AS offer_eur
FROM price_list
