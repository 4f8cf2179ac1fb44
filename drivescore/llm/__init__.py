"""Operators that prepare text and conversations for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a data folder.  Nothing else in the library imports this
package.
"""
