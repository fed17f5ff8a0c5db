"""Text corpus preparation for LLM training: scanning, deduplication, quality checks, mixing and tokenization.

Every operator takes a DataFrame with the columns `doc_id` (integer) and `text`, and returns all input
rows and columns plus one struct column, named by `output`. As with `withColumn`, an input column of
that name is replaced; no other column names can collide. Null text is treated as an empty string, and
empty input yields empty output. Whitening and clustering follow the same contract on `vec_id` and `embedding`.
"""
