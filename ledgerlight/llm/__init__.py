"""Operators for preparing language-model training data from a text corpus.

Each module holds one operator that takes a DataFrame and returns one;
:mod:`ledgerlight.llm.queries` applies them to the stored tables."""
