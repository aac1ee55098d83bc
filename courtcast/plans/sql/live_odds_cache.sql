-- uses: book_prices
SELECT * EXCLUDE (fetched_at, commence_time, is_first)
FROM book_prices
WHERE is_first AND make_timestamp(epoch_us(fetched_at))::DATE = DATE '2024-03-15'
