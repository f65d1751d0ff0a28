-- Merged bars with warehouse names.
SELECT ticker AS stock_ticker, trade_date AS measurement_date, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, volume AS trading_volume, load_id
FROM merged_prices
