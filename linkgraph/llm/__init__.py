"""Preparing text for language-model training: cleaning, scoring, counting and packing documents."""
