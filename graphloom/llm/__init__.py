"""Operations on training text: filtering, deduplication, private data, tokens and packing."""
