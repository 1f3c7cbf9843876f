"""Operators that prepare text, chats and embeddings for training language models.

Each module holds one operator with a general interface over a DataFrame and
a named job ``(spark, root) -> DataFrame`` that runs it over a whole table:
sharding, byte-level BPE coding, near-duplicate search over n-gram sets and
embeddings, quality scoring, personal data, chat formatting, packing, exact
top-k search, removal of repeated passages, ranked word search, alignment of
two tokenizers and scores from a language model.
"""
