"""Topic-agnostic DataFrame-to-DataFrame operators."""
