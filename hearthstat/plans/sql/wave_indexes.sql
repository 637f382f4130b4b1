-- The waves in order, with their price index and the local money per constant dollar.
SELECT wave, ordinal, price_index::DOUBLE AS price_index, 2586.89 * price_index::DOUBLE AS dollar
FROM (VALUES
    (2009, 1, 0.709890102), (2010, 2, 0.77845969), (2011, 3, 0.886005638),
    (2013, 4, 1), (2015, 5, 1.099176036)
) AS waves(wave, ordinal, price_index)
