-- Per series, the last ceil(0.2 n) training-frame days are test, the rest train.
SELECT series, order_date,
    CASE WHEN row_number() OVER (PARTITION BY series ORDER BY order_date)
              > count(*) OVER (PARTITION BY series) - ceil(0.2 * count(*) OVER (PARTITION BY series))
         THEN 'test' ELSE 'train' END AS split
FROM frame
