-- uses: loaded_series
SELECT entity, ts, frequency, origin FROM loaded_series
