SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM @exact_segments
