"""Operators that turn raw documents and pages into language-model training data.

Each module holds one operator with a general interface; ``queries`` applies them to whole
tables.  Nothing else in the library imports this subpackage.
"""
