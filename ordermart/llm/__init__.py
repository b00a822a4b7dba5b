"""Text corpus preprocessing for language model training: filter, deduplicate, tokenize and pack."""
