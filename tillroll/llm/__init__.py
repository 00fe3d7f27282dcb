"""Operators that prepare text for language-model training: quality scoring,
de-duplication by line, passage and document, benchmark decontamination, token
counts, page text extraction, URL rules, source mixing and vector search.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
:mod:`tillroll.llm.queries` applies them to the tables of a data folder.
"""
