"""Operations on text corpora and embeddings for preparing training data.

Each module holds one operation with its own parameters; ``queries`` applies
them to whole tables with production settings.
"""
