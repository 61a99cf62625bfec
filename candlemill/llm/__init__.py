"""Text corpus preprocessing for language models: filtering, deduplication, search, mixing and tokenization."""
