"""Preparing clinical and web text as training data for language models.

Operators over a table of documents (an id and a text column): tokenizing, token
counts, secret scans, benchmark decontamination, near- and exact-duplicate removal,
quality and toxicity filters, line de-duplication, and web-archive files.  Every
operator takes a DataFrame and returns one; ``medledger.llm.queries`` holds jobs that
apply them to a folder of tables.
"""
