-- However the rows are batched, the stream ends up with what the batch job computes.
SELECT * FROM $weekly_testing
