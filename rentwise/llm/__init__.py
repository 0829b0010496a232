"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` binds the operators to the tables of a
folder with production settings.  Every operator takes the names of its id and value columns, ignores all other
columns (whatever their names) and returns new rows keyed by the id.
"""
