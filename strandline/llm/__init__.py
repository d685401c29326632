"""Jobs that prepare text for language-model training: duplicates, filters, tokens, shards."""
