"""Text corpus preprocessing for language-model training.

Filtering      ``toxicity``, ``url_filter``, ``secret_scan``, ``decontamination``
Deduplication  ``jaccard_join``, ``chunk_dedup``, ``embedding_join``
Embeddings     ``hard_negatives``, ``whitening``
Scoring        ``katz``, ``token_counts``
Output         ``bpe``, ``training_shards``

``queries`` runs each operator on a directory of Parquet tables. The remaining modules contain supporting utilities.

All operators handle edge cases consistently. Each input row is a separate document, even if its id is null or
duplicated. Null text is treated as an empty string. An empty table produces an empty result. Columns that an operator
does not reference are never read, and filters pass them through unchanged. An output column overwrites any input
column with the same name.
"""
