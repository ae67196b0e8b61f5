"""Text corpus jobs: word statistics and training examples for language models."""
