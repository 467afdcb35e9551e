-- uses: occurrences
-- Each occurrence once for each of the 60 sliding windows that hold it.
SELECT *, epoch_ms((ms // 10000 + unnest(range(1, 61))) * 10000) AS window_end FROM occurrences
