-- Each poll's first winner prices, where they give a fair probability.
-- uses: book_prices
SELECT * FROM book_prices WHERE is_first AND fair_home_prob IS NOT NULL
